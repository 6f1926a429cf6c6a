"""Retail and marketing analytics on Spark, from raw loyalty-card data to published reports."""

from tillhouse.model.tables import DerivedModel, Model, StoredModel, open_model
from tillhouse.session import start_session
from tillhouse.settings import Settings

__all__ = [
    "DerivedModel",
    "Model",
    "Settings",
    "StoredModel",
    "open_model",
    "start_session",
]
