"""DataFrame-to-DataFrame operators of the monitoring pipeline."""
