"""Data quality: vault and star schema checks, diagnostics for landed drops, and load sign-off."""
