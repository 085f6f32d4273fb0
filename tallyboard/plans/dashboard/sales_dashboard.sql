SELECT * EXCLUDE (listed, status) FROM ${period_figures}
