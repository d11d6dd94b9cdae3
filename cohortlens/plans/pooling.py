"""Releases of several sites pooled into one data set."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.study import EXTRACTS
from cohortlens.sources.sinks import claim_folder, read_markers, write_verified, written_report


def pool_releases(spark: SparkSession, releases: dict[str, str], pooled_dir: str,
                  parallelism: int = 4) -> DataFrame:
    """Add each site's release to the data set in ``pooled_dir``; (extract, site, rows) of each.

    ``releases`` gives the release folder of each site. Every extract gets a folder with one
    part per site, so a site delivered again replaces its own rows and no other's. Rows carry
    the name of their site in front; none are merged. An incomplete release is refused.
    """
    for site, folder in releases.items():
        missing = set(EXTRACTS) - set(read_markers(spark, folder))
        if missing:
            raise ValueError(f"the release of {site} is not complete: {', '.join(sorted(missing))}")
    claim_folder(spark, pooled_dir)

    def part(extract: str, site: str) -> str:
        return f"{pooled_dir}/{extract}/{quote(site, safe='')}"

    def add(extract: str, site: str) -> None:
        rows = spark.read.parquet(f"{releases[site]}/{extract}")
        write_verified(rows.select(F.lit(site).alias("site"), "*"), part(extract, site), extract, owned=True)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda one: add(*one), [(name, site) for site in releases for name in EXTRACTS]))
    return reduce(DataFrame.unionByName, [
        written_report(spark, [part(name, site) for name in EXTRACTS])
        .select("extract", F.lit(site).alias("site"), "rows") for site in releases])


def read_pooled(spark: SparkSession, pooled_dir: str, extract: str) -> DataFrame:
    """One extract of all pooled sites."""
    return spark.read.parquet(f"{pooled_dir}/{extract}/*")
