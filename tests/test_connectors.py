"""Connector tests using fake services. All URLs, keys and responses are synthetic."""

from __future__ import annotations

import html
import io
import time
from dataclasses import dataclass
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl
from xml.etree import ElementTree

import pytest

from clerkwork import Tables
from clerkwork.connectors import erp, http, registry, sensors
from clerkwork.connectors.registry_soap import RegistryError, SoapRegistryClient
from clerkwork.plans.registry.audit import RateLimits, audit_requests
from clerkwork.plans.registry.queries import RUN_TIME
from clerkwork.sources.schemas import SCHEMAS
from tests.brute_force import stated
from tests.support import assert_rows, crash_at_commit


def test_http_failures_are_returned_as_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.host == "slow.example":
            raise TimeoutError(f"after {timeout}")
        if request.host == "busy.example":
            raise HTTPError(request.full_url, 503, "", Message(), io.BytesIO(b"busy"))
        return addinfourl(
            io.BytesIO(request.data or b"7"), Message(), request.full_url, 200
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http.request("http://ok.example", 8) == (200, "7")
    assert http.request("https://ok.example", 8, "żółć") == (200, "żółć")
    assert http.request("http://busy.example", 8) == (503, "busy")
    assert http.request("http://slow.example", 8) == (None, "TimeoutError: after 8")
    assert http.request("file:///etc/hostname", 8).status is None


@pytest.mark.parametrize(
    ("pause", "error"), [(0.05, "TimeoutError"), (0, "longer than")]
)
def test_unbounded_response_is_aborted(monkeypatch, pause, error):
    class InfiniteStream(io.BytesIO):
        def read1(self, size):
            time.sleep(pause)
            return b"7" * (1 if pause else size)

    raw_response = addinfourl(InfiniteStream(), Message(), "")
    monkeypatch.setattr("urllib.request.urlopen", lambda *_, **__: raw_response)
    response = http.request("http://slow.example", 1)
    assert response.status is None and error in response.body


def test_each_cycle_polls_every_device_with_new_reading_ids(
    spark, store, odd_data, tmp_path
):
    def fake_fetch(url: str, timeout: float):
        return (
            (None, "timed out")
            if url == "http://a.example"
            else (200, f"within {timeout}")
        )

    feed_dir = str(tmp_path / "feed")
    for num_cycles in (2, 1):
        sensors.poll_on_schedule(
            Tables(spark, odd_data), store, feed_dir, 0, num_cycles, fake_fetch
        )
    readings = spark.read.schema(SCHEMAS["sensor_readings"]).parquet(feed_dir)
    rules = [
        rule
        for rule in stated("device_rules_load", odd_data)
        if rule["verdict"] == "OK"
    ]
    responses = [(rule["device_key"], *fake_fetch(rule["url"], 8.0)) for rule in rules]
    assert_rows(readings.select("device_key", "http_status", "body"), 3 * responses)
    assert_rows(readings.select("reading_id"), zip(range(1, 3 * len(rules) + 1)))


@dataclass
class FakeClock:
    moment: float

    def now(self) -> float:
        return self.moment

    def wait_until(self, moment: float) -> None:
        self.moment = max(self.moment, moment)


class FlakyRegistry:
    """Fake registry: tax IDs ending in 0 fail, those ending in 1 are not found, and only the
    third report type returns data."""

    def __enter__(self) -> FlakyRegistry:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        return None

    def search(self, nip: str) -> str:
        if nip.endswith("0"):
            raise RegistryError("connection reset")
        return "" if nip.endswith("1") else f"<dane><Regon>{nip[:9]}</Regon></dane>"

    def report(self, regon: str, name: str) -> str:
        return (
            f"<dane><Krs>0{regon}</Krs></dane>"
            if name == registry.REPORT_NAMES[2]
            else "none"
        )


def test_lookups_respect_shared_rate_limits_and_resume_after_crash(
    spark, store, small_data
):
    rate_config = registry.RateLimitConfig(clock=FakeClock(RUN_TIME.timestamp()))

    def run_lookups() -> None:
        tables = Tables(spark, small_data)
        registry.look_up_uncached_tax_ids(
            tables, store, FlakyRegistry(), RUN_TIME, pace=rate_config, save_every=20
        )

    with pytest.raises(InterruptedError), crash_at_commit(2, after=True):
        run_lookups()
    run_lookups()

    routes = stated("registry_cache_split", small_data)
    uncached_nips = [row["nip"] for row in routes if row["route"] != "CACHED"]
    calls = store.read("calls")
    assert_rows(calls.where("report_ord = 0").select("nip"), zip(uncached_nips))
    assert_rows(
        audit_requests(calls).groupBy("over_limit").count(), [(False, calls.count())]
    )
    failures_by_suffix = {"0": ("ERROR", None), "1": ("NOT_FOUND", None)}
    expected = [
        (nip, *failures_by_suffix.get(nip[-1], ("FOUND", f"0{nip[:9]}")))
        for nip in uncached_nips
    ]
    cache = store.read("cache").where("effect <> 'KEPT'")
    assert_rows(cache.select("nip", "status", "krs"), expected)


class FirstLoginFailsRegistry(FlakyRegistry):
    """Fake registry that rejects the first login attempt."""

    logins = 0

    def __enter__(self) -> FirstLoginFailsRegistry:
        self.logins += 1
        if self.logins == 1:
            raise RegistryError("refused")
        return self


def test_failed_login_is_recorded_and_worker_continues(spark):
    tax_ids = spark.range(3).selectExpr("concat(id, '1') AS nip")
    calls = registry.ask(
        tax_ids,
        FirstLoginFailsRegistry(),
        registry.RateLimitConfig(lanes=1, clock=FakeClock(0)),
    )
    assert_rows(calls.select("fault"), [("login: refused",), (None,), (None,)])


def test_parallel_workers_wait_for_rate_limit_slots_on_system_clock(spark):
    rate_config = registry.RateLimitConfig(RateLimits(20, 1200, 72_000), lanes=3)
    tax_ids = spark.range(24).selectExpr("concat(id, '1') AS nip")
    calls = registry.ask(tax_ids, FlakyRegistry(), rate_config)
    call_times = sorted(calls.selectExpr("call_id", "unix_micros(called_at)").collect())
    assert all(sent_at >= scheduled_at - 1000 for scheduled_at, sent_at in call_times)
    assert all(
        later[0] - earlier[0] > 50_000
        for earlier, later in zip(call_times, call_times[1:])
    )


def test_soap_client_logs_in_sends_requests_and_logs_out():
    search_result = "<root><dane><Nazwa>A &amp; B</Nazwa></dane></root>"
    results = {
        "Zaloguj": "session-1",
        "DaneSzukajPodmioty": search_result,
        "Wyloguj": "true",
    }
    sent_requests = []

    def fake_send(_url, _timeout, envelope, headers):
        request = ElementTree.fromstring(envelope).find("{*}Body/*")
        name = request.tag.rpartition("}")[2]
        sent_requests.append((name, "".join(request.itertext()), headers["sid"]))
        if name not in results:
            return http.HttpResponse(500, "fault")
        return http.HttpResponse(
            200, f"--part\n<{name}Result>{html.escape(results[name])}</{name}Result>"
        )

    with SoapRegistryClient("https://registry.example", "key<1>", fake_send) as session:
        assert session.search("123") == search_result
        with pytest.raises(RegistryError, match="500"):
            session.report("456", "Full")
    assert sent_requests == [
        ("Zaloguj", "key<1>", ""),
        ("DaneSzukajPodmioty", "123", "session-1"),
        ("DanePobierzPelnyRaport", "456Full", "session-1"),
        ("Wyloguj", "session-1", "session-1"),
    ]


def test_delivery_retries_only_lock_errors_and_is_idempotent(spark, store, tmp_path):
    def fake_send(change: dict) -> str | None:
        with open(Path(tmp_path, change["attr"]), "a") as attempt_log:
            attempt_log.write(change["call_mode"][0])
            errors = {
                "refused": "no such field",
                "stuck": "Row is LOCKED BY ANOTHER USER",
            }
            errors["busy"] = (
                "ORA-00054: resource busy" if attempt_log.tell() < 3 else None
            )
        return errors.get(change["attr"])

    names = ["fine", "busy", "refused", "stuck"]
    updates = spark.createDataFrame(
        [(n, "1", n) for n in names], ["objid", "objversion", "attr"]
    )
    report = spark.createDataFrame(
        [(1, "fault", "CHECK")], ["reading_id", "attr", "call_mode"]
    )
    changes = erp.build_update_changes(updates, "part").union(
        erp.build_create_changes(report, "fault", "reading_id")
    )
    erp.deliver(
        changes, store, fake_send, erp.DeliveryConfig(pause_seconds=0, save_every=3)
    )
    expected = [
        ("fine", "DELIVERED", 1),
        ("fault", "DELIVERED", 1),
        ("busy", "DELIVERED", 3),
    ]
    expected += [("refused", "FAILED", 1), ("stuck", "LOCKED", 5)]
    assert_rows(store.read("outcomes").select("attr", "outcome", "attempts"), expected)

    erp.deliver(changes, store, fake_send, erp.DeliveryConfig(attempts=1))
    assert [len((tmp_path / name).read_text()) for name in names] == [1, 3, 2, 6]
    assert [(tmp_path / name).read_text() for name in ("fine", "fault")] == ["D", "C"]
