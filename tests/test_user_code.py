"""Tests for user-defined functions, tasks and service clients."""

import asyncio

import pytest
from pyspark.errors import PySparkException

from panewise.operators.remote import Response, call_service
from panewise.operators.user_code import RecordFunction, call_function, process_records
from panewise.plans.promotions import envelope_router
from panewise.streaming.tasks import Send
from tests.comparing import rows_of


def test_udf_receives_nulls_and_full_precision_bigints(frame):
    df = frame([(2**53 + 1, None), (None, "a")], "n bigint, s string")
    result = df.select(call_function(lambda n, s: f"{n!r} {s!r}", "string", "n", "s"))
    assert rows_of(result) == [("9007199254740993 None",), ("None 'a'",)]


@pytest.fixture
def journal(tmp_path):
    return tmp_path / "journal"


@pytest.fixture
def note(journal):
    def append_line(text):
        with journal.open("a") as file:
            print(text, file=file)

    return append_line


@pytest.fixture
def count_up(note):
    class RangeEmitter(RecordFunction):
        def setup(self):
            note("setup")

        def process(self, record):
            return ((number,) for number in range(record["n"]))

        def close(self):
            note("close")

    return RangeEmitter()


def test_record_function_is_set_up_once_and_emits_zero_or_more_rows(
    frame, count_up, journal
):
    counts = [0, 25_000, *[1] * 200]
    result = process_records(
        frame(counts, "n int").coalesce(1), count_up, "i int", keep=["n"]
    )
    assert rows_of(result) == rows_of((n, i) for n in counts for i in range(n))
    assert journal.read_text().split() == ["setup", "close"]


def test_record_function_is_closed_after_failure(frame, count_up, journal):
    with pytest.raises(PySparkException, match="TypeError"):
        process_records(frame([None], "n int").coalesce(1), count_up, "i int").collect()
    assert journal.read_text().split() == ["setup", "close"]


def test_sending_to_unbound_output_fails_job(spark, awkward_dir):
    class UnboundOutputHandler(RecordFunction):
        def process(self, record):
            yield Send("nowhere", None)

    with pytest.raises(PySparkException, match="No output is bound for.*nowhere"):
        envelope_router(spark, awkward_dir, handler=UnboundOutputHandler())


@pytest.fixture
def call(frame, note):
    """Return a helper that calls a fake service.

    Smaller request values have higher latency. The service logs its peak concurrency on close.
    """

    class FakeService:
        async def open(self):
            self.in_flight = self.peak = 0

        async def call(self, request):
            if request == -1:
                raise ConnectionError("refused")
            self.in_flight += 1
            self.peak = max(self.peak, self.in_flight)
            await asyncio.sleep(60 if request == 0 else 0.05 / request)
            self.in_flight -= 1
            return Response(500) if request == 13 else Response(200, str(request))

        async def close(self):
            note(f"closed after {self.peak} at once")

    def send_requests(requests, **settings):
        df = frame(requests, "request int").coalesce(1)
        return [
            tuple(row)
            for row in call_service(df, "request", FakeService, **settings).collect()
        ]

    return send_requests


def test_calls_run_concurrently_up_to_limit_and_responses_match_input_rows(
    call, journal
):
    assert call(range(1, 250), max_in_flight=7) == [
        (13, 500, None, None) if n == 13 else (n, 200, str(n), None)
        for n in range(1, 250)
    ]
    assert journal.read_text() == "closed after 7 at once\n"


def test_failures_and_timeouts_can_be_recorded(call):
    assert call([-1, 0, 5], timeout_seconds=1, record_failures=True) == [
        (-1, None, None, "ConnectionError('refused')"),
        (0, None, None, "TimeoutError()"),
        (5, 200, "5", None),
    ]


def test_timeout_applies_per_call(call):
    assert (
        call([1] * 30, max_in_flight=1, timeout_seconds=1) == [(1, 200, "1", None)] * 30
    )


def test_transport_error_fails_job_by_default_and_closes_client(call, journal):
    with pytest.raises(PySparkException, match="refused"):
        call([0, -1])
    assert journal.read_text().startswith("closed")
