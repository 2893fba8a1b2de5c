"""Cleaning, exploring and modelling manually entered injury data on Spark."""

from sideline.explorer import Explorer
from sideline.functions.bands import RISK_BANDS, Bands
from sideline.ml.cleaner import Cleaner
from sideline.ml.features import RiskIndex
from sideline.ml.predictor import InjuryPredictor, TrainedPredictor
from sideline.ml.store import load_model, save_model
from sideline.ml.terms import TermTable
from sideline.operators.cleaning import clean
from sideline.runtime import build_session
from sideline.sources.versions import VersionedFolder

__all__ = [
    "RISK_BANDS",
    "Bands",
    "Cleaner",
    "Explorer",
    "InjuryPredictor",
    "RiskIndex",
    "TermTable",
    "TrainedPredictor",
    "VersionedFolder",
    "build_session",
    "clean",
    "load_model",
    "save_model",
]
