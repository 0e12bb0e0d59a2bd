"""Rate-limited company registry lookups for tax IDs that miss the cache.

Rate limits apply to the whole job, not per task. Time is divided into slots long enough that one
request per slot satisfies every limit, and slots are assigned round-robin to the partitions
(``lanes``). Tasks therefore need no coordination beyond synchronized clocks. Speculative execution
would duplicate a partition's requests and must be disabled.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol, Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork.connectors.http import require_speculation_disabled
from clerkwork.functions.text import WHITESPACE
from clerkwork.functions.xml_records import make_record_parser
from clerkwork.operators.batches import iter_batches
from clerkwork.plans.registry import jobs, replies, sync
from clerkwork.plans.registry.audit import WINDOW_SECONDS, RateLimits
from clerkwork.plans.registry.cache import CACHE_TTL_DAYS
from clerkwork.sinks.store import Store
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.sources.tables import Tables

# The registry's full reports, in order of preference.
REPORT_NAMES = (
    "BIR11OsPrawna",
    "BIR11OsFizycznaDzialalnoscCeidg",
    "BIR11OsFizycznaDzialalnoscPozostala",
    "BIR11OsFizycznaRolnicza",
    "BIR11JednLokalnaOsPrawnej",
    "BIR11JednLokalnaOsFizycznej",
)
# Safety factor on the slot length, to allow for scheduling jitter and clock skew.
RATE_LIMIT_MARGIN = 1.05
CHECKPOINT_INTERVAL = 200


class RegistryClient(Protocol):
    """A registry session, used as a context manager. Failed requests raise OSError."""

    def __enter__(self) -> Self: ...
    def __exit__(self, *exc_info: object) -> None: ...
    def search(self, nip: str) -> str: ...
    def report(self, regon: str, name: str) -> str: ...


class Clock:
    def now(self) -> float:
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        time.sleep(max(0.0, timestamp - self.now()))


@dataclass(frozen=True)
class RateLimitConfig:
    limits: RateLimits = RateLimits()
    lanes: int = 4
    client_name: str = "clerkwork"
    clock: Clock = Clock()

    @property
    def slot_seconds(self) -> float:
        limits = self.limits.by_span()
        return RATE_LIMIT_MARGIN * max(
            WINDOW_SECONDS[window] / limits[window] for window in limits
        )


def ask(
    tax_ids: DataFrame,
    client: RegistryClient,
    pace: RateLimitConfig,
    not_before: float = 0.0,
) -> DataFrame:
    """Look up each ``nip`` and return the request log in the ``registry_calls`` schema.

    After a search hit, full reports are requested until one can be parsed. Every evaluation of the
    DataFrame repeats the requests. ``call_id`` is the start of the call's slot in microseconds.
    """
    schema = StructType.fromDDL(SCHEMAS["registry_calls"])
    arrow_schema = to_arrow_schema(schema)
    parse_record = make_record_parser(replies.RECORD_TAG, replies.FIELD_TAGS)
    clock = pace.clock
    num_partitions = pace.lanes
    slot_seconds = pace.slot_seconds
    client_name = pace.client_name

    def acquire_slots(partition_id: int) -> Iterator[int]:
        slot = math.ceil(not_before / slot_seconds)
        while True:
            slot = max(slot + 1, math.ceil(clock.now() / slot_seconds))
            slot += (partition_id - slot) % num_partitions
            clock.wait_until(slot * slot_seconds)
            yield round(slot * slot_seconds * 1e6)

    def execute_call(
        call_id: int, request: Callable[..., str], *args: str
    ) -> tuple[dict, dict | None]:
        row = {
            "call_id": call_id,
            "called_at": datetime.fromtimestamp(clock.now(), UTC),
        }
        try:
            body = request(*args)
        except OSError as error:
            return {**row, "fault": str(error)}, None
        return {**row, "body": body}, parse_record(body.strip(WHITESPACE))

    def look_up_tax_id(
        nip: str, session: RegistryClient, slots: Iterator[int]
    ) -> Iterator[dict]:
        row, record = execute_call(next(slots), session.search, nip)
        lookup_fields = {
            "lookup_id": row["call_id"],
            "client_name": client_name,
            "nip": nip,
        }
        yield {**lookup_fields, **row, "report_ord": 0}
        regon = (
            record
            and record["has_record"]
            and record.get("regon", "").strip(WHITESPACE)
        )
        for report_ord, report_name in enumerate(REPORT_NAMES if regon else (), 1):
            row, record = execute_call(next(slots), session.report, regon, report_name)
            yield {**lookup_fields, **row, "report_ord": report_ord}
            if record is not None:
                break

    def build_login_error_row(call_id: int, nip: str, error: OSError) -> dict:
        ids = {"call_id": call_id, "lookup_id": call_id, "nip": nip, "report_ord": 0}
        called_at = datetime.fromtimestamp(clock.now(), UTC)
        return {
            **ids,
            "client_name": client_name,
            "called_at": called_at,
            "fault": f"login: {error}",
        }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slots = acquire_slots(TaskContext.get().partitionId())
        for batch in batches:
            nips, calls = batch["nip"].to_pylist(), []
            while nips:
                # Login and logout count toward the rate limit. Each failed login fails one tax ID.
                login_call_id = next(slots)
                try:
                    with client as session:
                        while nips:
                            calls += look_up_tax_id(nips.pop(), session, slots)
                        next(slots)
                except OSError as error:
                    if nips:
                        calls.append(
                            build_login_error_row(login_call_id, nips.pop(), error)
                        )
            yield pa.RecordBatch.from_pylist(calls, arrow_schema)

    return (
        tax_ids.select("nip")
        .repartition(num_partitions, "nip")
        .mapInArrow(process_partition, schema)
    )


def look_up_uncached_tax_ids(
    tables: Tables,
    store: Store,
    client: RegistryClient,
    run_time: datetime,
    cache_days: int = CACHE_TTL_DAYS,
    pace: RateLimitConfig = RateLimitConfig(),
    save_every: int = CHECKPOINT_INTERVAL,
) -> None:
    """Query the registry for every candidate tax ID without a fresh cache entry.

    After each batch of about ``save_every`` tax IDs, the requests are appended to ``calls`` and the
    results are upserted into ``cache``, so a restart only looks up the remaining IDs. A later
    registry sync on the same store reads these results from the cache.
    """
    require_speculation_disabled(store.spark)
    candidates = jobs.route_gap_candidates(
        tables, jobs.open_cache(tables, store), run_time, cache_days
    )
    uncached = candidates.where("route <> 'CACHED'").select("nip", sync.cache_effect())
    for batch in iter_batches(uncached, "nip", save_every):
        last_call_time = store.mark("last_call") or 0.0
        with store.transaction() as transaction:
            transaction.append("calls", ask(batch, client, pace, last_call_time))
            calls = transaction.written("calls")
            results = replies.build_lookup_results(replies.parse_calls(calls))
            transaction.upsert("cache", results.join(batch, "nip"), ["nip"])
            max_called_at = calls.agg(F.max("called_at").cast("double")).first()[0]
            transaction.set_mark("last_call", max_called_at or last_call_time)
