"""DataFrame-to-DataFrame operators: merges, filters, audiences, reports, sampling."""
