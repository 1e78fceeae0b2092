"""Store initialization job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wickline.jobs.metrics import record_counts
from wickline.operators.symbols import validate_listings, default_listings
from wickline.schemas import STRING, SYMBOL_LISTINGS, schema
from wickline.sources.store import MarketStore
from wickline.sources.table import TableSpec

REJECTED_LISTINGS = TableSpec(
    "rejected_listings", schema(SYMBOL_LISTINGS, reason=STRING), key=("listing_id",)
)


def init_store(
    store: MarketStore, listings: DataFrame | None = None, run_id: str | None = None
) -> dict[str, int]:
    """Create the core tables, insert missing symbols and publish the hourly view.

    Existing symbols are never updated, and each new symbol uses its first valid listing.
    ``listings`` defaults to the major trading pairs.
    """
    store.create_tables()
    validated = validate_listings(
        default_listings(store.spark) if listings is None else listings
    )
    is_rejected = col("reason").isNotNull()
    accepted = validated.filter(~is_rejected).withColumn(
        "icon_url", lit(None).cast("string")
    )
    counts = {
        "listings_rejected": store.table(REJECTED_LISTINGS).insert_absent(
            validated.filter(is_rejected)
        ),
        "symbols_added": store.symbols.insert_absent(accepted, arrival=["listing_id"]),
    }
    store.publish_hourly_view()
    return record_counts(store, "init", counts, run_id)
