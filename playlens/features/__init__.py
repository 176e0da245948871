"""Feature engineering: transform raw reviews into feature tables for models and recommenders."""
