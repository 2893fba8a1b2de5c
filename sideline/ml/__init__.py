"""Fitted components for data cleaning, preprocessing and modelling, plus model evaluation.

Estimators and fitted stages follow the ``pyspark.ml`` API, so they can be used in any ``Pipeline``.
"""
