"""Learned and statistical models of usage: clusters, forecasts and anomaly scores.

Features are built with DataFrame aggregates and bounded windows; models are
Spark MLlib estimators, so fitting and scoring are distributed like any job.
"""
