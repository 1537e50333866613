"""Predictive models that help the office prioritize its work.

Each model trains on historical data, scores a later holdout period, and writes its evaluation
metrics to the `<model>_quality` findings table.
"""
