"""Customer and address tables for test environments, without personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.masking import mask_id, mask_text
from quayside.workspace import staged

CUSTOMER_TEXTS = ("name", "phone")
ADDRESS_TEXTS = ("source_ref", "address1", "address2", "address3")


def publish_masked(customers: DataFrame, addresses: DataFrame, secret: bytes, folder: str) -> DataFrame:
    """Write masked copies to ``folder``/customer and ``folder``/address; return the customers with their ``address_rows``.

    Ids, names, phones, source references and street lines get substitutes:
    equal values equal ones, in both tables, so joins and counts give what they
    give on the originals. Other columns stay as they are. ``secret`` has 1 to
    64 bytes; the same secret gives the same substitutes in every run. Keep it
    from users of the copies: with it, guesses of the originals can be tested.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    text, number = mask_text(secret), mask_id(secret)
    written = []
    for table, name, columns in ((customers, "customer", CUSTOMER_TEXTS), (addresses, "address", ADDRESS_TEXTS)):
        masked = table.withColumns({"customer_id": number("customer_id")} | {c: text(c) for c in columns})
        masked.write.parquet(f"{folder}/{name}")
        written.append(table.sparkSession.read.schema(masked.schema).parquet(f"{folder}/{name}"))
    copies, masked_addresses = written
    counts = masked_addresses.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count("*").alias("address_rows"))
    # Written first, so that a customer with very many rows can be split in the join.
    found = copies.join(staged(counts, "address-counts"), "customer_id", "left")
    return found.select(*copies.columns, F.coalesce("address_rows", F.lit(0)).alias("address_rows"))
