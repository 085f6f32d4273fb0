SELECT * EXCLUDE (user_name, first_name, last_name, listed) FROM ${period_figures}
