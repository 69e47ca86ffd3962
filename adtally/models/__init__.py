"""Fitted models, predictions and recommendations. Models train on their full input, without sampling."""
