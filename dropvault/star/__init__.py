"""Star schema with four dimensions and the order-line fact table, built from vault tables keyed by name.

Column prefixes: id_ surrogate key, fk_ dimension foreign key, co_ code, ds_ description, qt_ quantity, vl_ value,
dt_ date or timestamp, fl_ flag.
"""
