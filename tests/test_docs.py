"""Check that the documentation stays in sync with the code."""

from __future__ import annotations

import re
import tomllib
from pathlib import Path
from dropvault.model import Model, parse_entity
from tests.building import MODEL

ROOT = Path(__file__).parents[1]


def test_readme_entity_example_is_compatible_with_sales_model():
    example = re.search(
        r"```toml\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )[1]
    model = Model([*MODEL.declared, parse_entity(tomllib.loads(example))])
    assert [table.name for table in model.vault_tables(["shop"])] == [
        "hub_shop",
        "lnk_shop_nation",
        "sat_shop",
    ]
