"""The classifier that predicts whether a care gap will be closed within 30 days."""
