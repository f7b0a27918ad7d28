"""DataFrame-to-DataFrame operators: transactions, panels, profiles, sampling,
features, models, metrics and scoring."""
