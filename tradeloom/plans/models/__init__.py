"""Models that predict values the rules do not determine, each evaluated on a holdout set."""
