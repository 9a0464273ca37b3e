"""Temperature models: training, validation, persistence and scoring."""
