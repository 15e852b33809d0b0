"""Load the manually maintained list of chronic diagnosis codes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, length

from carelake.functions.text import first_label, empty_to_null
from carelake.jobs.catalog import announce_loads
from carelake.jobs.layout import CHRONIC_CODES
from carelake.sources.csv_files import read_csv
from carelake.sources.lake import Transaction
from carelake.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

REJECTED_CODES = "quarantine/chronic_codes"

# The declared maximum length of each column, in characters.
MAX_LENGTHS = {"icd10_code": 10, "condition_name": 200, "condition_category": 50}


def load_chronic_codes(transaction: Transaction, csv_path: str) -> DataFrame:
    """Overwrite the chronic code table from a CSV file and return the new table.

    Rows with a missing code or a value over the length limit are quarantined, never truncated.
    """
    codes_df = read_csv(transaction.spark, csv_path, SCHEMAS["chronic_codes"])
    too_long = {
        f"{name}_too_long": length(name) > limit for name, limit in MAX_LENGTHS.items()
    }
    validated_df = codes_df.select(
        *[empty_to_null(name).alias(name) for name in MAX_LENGTHS]
    ).withColumn(
        "reason", first_label({"missing_code": isnull("icd10_code"), **too_long})
    )
    n_rejected = transaction.replace(
        REJECTED_CODES, validated_df.filter("reason IS NOT NULL")
    ).count()
    if n_rejected:
        log.warning(
            "Left out %d rows of the code list; see %s", n_rejected, REJECTED_CODES
        )
    transaction.after_commit.add(announce_loads)
    return transaction.replace(
        CHRONIC_CODES, validated_df.filter("reason IS NULL").drop("reason")
    )
