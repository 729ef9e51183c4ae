"""DataFrame-in, DataFrame-out operators: rule evaluation, facts, metrics,
work queues, data-quality checks and payer rulesets."""
