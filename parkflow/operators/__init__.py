"""DataFrame-to-DataFrame building blocks of the sync, reconciliation and report jobs."""
