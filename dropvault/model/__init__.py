"""Entity declarations that drive landing, staging, vault tables and data quality checks."""

from dropvault.model.catalog import Model, read_model, sales_model
from dropvault.model.entity import DeclarationError, Entity, parse_entity
from dropvault.model.vault_tables import VaultTable

__all__ = [
    "DeclarationError",
    "Entity",
    "Model",
    "VaultTable",
    "parse_entity",
    "read_model",
    "sales_model",
]
