"""Jobs on the persons behind addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listkeeper.config import EXTRACT_SETTINGS
from listkeeper.operators.ledgers import DNC, UNSUBSCRIBE
from listkeeper.operators.persons import personal_keys, persons_of
from listkeeper.plans.ledger_jobs import grown_ledgers
from listkeeper.session import use_utc
from listkeeper.sources.tables import SourceTables


def person_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address of each person who unsubscribed or asked not to be contacted, with the linking records."""
    use_utc(spark)
    src = SourceTables(spark, tables_dir)
    listed = grown_ledgers(src, EXTRACT_SETTINGS, (UNSUBSCRIBE, DNC))
    requests = listed[UNSUBSCRIBE].select("email").unionByName(listed[DNC].select("email"))
    return persons_of(personal_keys(src.contacts, src.partners), requests)
