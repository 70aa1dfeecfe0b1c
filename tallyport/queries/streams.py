"""Queries that replay the stored tables through the streaming jobs in ``batches`` loads.

A call with the same ``target`` and ``batches`` as an earlier one resumes where it stopped. To
stream from a live folder, start the jobs in ``tallyport.streaming`` on your own ``LandingZone``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyport.queries.wiring import resolve_output_folder
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store
from tallyport.streaming import intake, invoices, receipts
from tallyport.streaming.landing import LandingZone, split_into_loads

DEFAULT_NUM_BATCHES = 2


def _open_landing_and_store(
    spark: SparkSession, target: str | None
) -> tuple[LandingZone, Store]:
    folder = resolve_output_folder(spark, target)
    return LandingZone(spark, f"{folder}/landing"), Store(spark, f"{folder}/output")


def _replay_tables(
    tables: Tables, landing: LandingZone, batches: int, *table_names: str
) -> list[DataFrame]:
    return [landing.replay(tables, name, batches) for name in table_names]


def stream_declaration_intake(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest export workbooks as they arrive, appending their cleaned lines exactly once."""
    landing, store = _open_landing_and_store(spark, target)
    streams = _replay_tables(
        Tables(spark, data_dir), landing, batches, "declaration_workbooks"
    )
    intake.start_declaration_intake(*streams, store).awaitTermination()
    return store.read("lines")


def stream_invoice_balance(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain a running balance of declared vs. invoiced amounts per invoice."""
    tables, (landing, store) = Tables(spark, data_dir), _open_landing_and_store(
        spark, target
    )
    sources = {
        "declarations": tables["declarations"].select(
            *invoices.BALANCE_INPUT_COLUMNS, "source_file"
        ),
        "invoices": tables["invoices"].select(*invoices.BALANCE_INPUT_COLUMNS),
    }
    loads_per_source = (
        split_into_loads(df, "row_id", batches) for df in sources.values()
    )
    for load_index, loads in enumerate(zip(*loads_per_source)):
        for source_name, df in zip(sources, loads):
            landing.deliver(source_name, df, f"load-{load_index}")
        invoices.start_invoice_balance(
            *map(landing.stream, sources), store
        ).awaitTermination()
    return invoices.get_invoice_balances(store)


def stream_invoice_faults(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Validate invoice lines as they are posted and return the validation errors."""
    tables, (landing, store) = Tables(spark, data_dir), _open_landing_and_store(
        spark, target
    )
    streams = _replay_tables(tables, landing, batches, "invoices")
    invoices.start_invoice_validation(
        *streams, tables["tariffs"], store
    ).awaitTermination()
    return store.read("faults")


def stream_first_receipts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Deduplicate both logistics streams into one current record per delivery."""
    landing, store = _open_landing_and_store(spark, target)
    streams = _replay_tables(
        Tables(spark, data_dir), landing, batches, "shipments_a", "shipments_b"
    )
    receipts.start_first_receipts(*streams, store).awaitTermination()
    return store.read("receipts")


def stream_daily_receipts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Count received shipments per country and day, handling duplicate and late events."""
    landing, store = _open_landing_and_store(spark, target)
    streams = _replay_tables(Tables(spark, data_dir), landing, batches, "shipments_b")
    receipts.start_daily_receipts(*streams, store).awaitTermination()
    return store.read("days")


def stream_shipment_invoicing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track which received deliveries have not been invoiced yet."""
    landing, store = _open_landing_and_store(spark, target)
    streams = _replay_tables(
        Tables(spark, data_dir), landing, batches, "shipments_b", "invoices"
    )
    receipts.start_shipment_invoicing(*streams, store).awaitTermination()
    return receipts.get_received_deliveries(store)
