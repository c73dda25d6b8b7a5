"""Models trained on stored sales and feedback data."""
