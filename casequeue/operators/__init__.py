"""DataFrame-to-DataFrame operators: rules, queue, drill-down, reports, audits and analyses."""
