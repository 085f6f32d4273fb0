FROM ${sales_dashboard}
