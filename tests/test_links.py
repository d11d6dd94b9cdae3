"""The link audit against one plain count per link."""

from __future__ import annotations

import pytest

from cohortlens.operators.links import LINKS
from cohortlens.plans.queries import audit_links
from tests.bags import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_link_is_counted(spark, data_dir, folder):
    path = data_dir / folder
    if not path.exists():
        pytest.skip(f"{path} is absent")
    got = {(r.table, r.link_column): (r["rows"], r.null_links, r.broken_links)
           for r in audit_links(spark, str(path)).collect()}
    want = {(table, column): duck(path).sql(
        f"SELECT count(*), count(*) - count({column}), count(*) FILTER ({column} IS NOT NULL"
        f" AND {column} NOT IN (SELECT {key} FROM {target})) FROM {table}").fetchall()[0]
        for table, columns in LINKS.items() for column, (target, key) in columns.items()}
    assert got == want and len(got) == 20
