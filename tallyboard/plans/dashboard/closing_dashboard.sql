SELECT * EXCLUDE (listed, status) FROM ${closing_figures}
