"""Reports on the stored tables: money flows, data churn, corrections and restatements."""
