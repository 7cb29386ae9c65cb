"""Claims for analysts outside: no patient or claim numbers, no true dates."""

from __future__ import annotations

import hmac
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.shipping import ship_by_value
from claimlens.plans.warehouse import Warehouse, schema_of

ship_by_value(__name__)


def pseudonyms(secret: bytes) -> Callable[[str | None], tuple[str, int]]:
    """A function that gives a patient's key and the days, 1 to 365, by which their dates move back.

    The secret is prepared once and not for every patient, which would take longer than the codes themselves.
    """
    key, shift = hmac.new(secret, b"key", "sha256"), hmac.new(secret, b"shift", "sha256")

    def of(patient_id: str | None) -> tuple[str, int]:
        name = b"-" if patient_id is None else b"+" + patient_id.encode()
        (k := key.copy()).update(name)
        (s := shift.copy()).update(name)
        return k.hexdigest(), int.from_bytes(s.digest(), "big") % 365 + 1

    return of


def pseudonym(patient_id: str | None, secret: bytes) -> tuple[str, int]:
    """One patient's key and shift."""
    return pseudonyms(secret)(patient_id)


def deidentified(fact: DataFrame, secret: bytes) -> DataFrame:
    """Fact rows under patients' pseudonyms, with all dates of a patient moved back alike.

    The secret travels to the workers inside the function's code, so neither
    plans nor event logs show it.  Rows are put in an order that follows their
    published values only.
    """

    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replacement = pseudonyms(secret)
        for ids in batches:
            keys, shifts = zip(*map(replacement, ids.to_pylist())) if len(ids) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(keys, pa.string()), pa.array(shifts, pa.int32())], ["key", "shift"])

    replaced = F.arrow_udf(replace, "key string, shift int", F.ArrowUDFType.SCALAR_ITER)
    names = schema_of("published_claims").names
    hidden = fact.withColumn("patient", replaced("patient_id"))
    rows = hidden.select(*[
        F.col("patient.key").alias(c) if c == "patient_key" else F.date_sub(c, F.col("patient.shift")).alias(c) if c.endswith("_date") else F.col(c)
        for c in names])
    mixed = F.xxhash64(*names)
    return rows.repartition(mixed).sortWithinPartitions(mixed)


def publish_deidentified_claims(fact: DataFrame, warehouse: Warehouse, secret: bytes) -> DataFrame:
    """Write ``published_claims``; the same secret gives patients the same keys and shifts in every publication."""
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    warehouse.overwrite(deidentified(fact, secret), "published_claims")
    return warehouse.read("published_claims")
