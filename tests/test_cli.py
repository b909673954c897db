"""Tests for the command-line interface."""

import pytest

from panewise.cli import main
from panewise.plans import JOBS
from tests.comparing import rows_of
from tests.landing import append_file, append_events, append_readings


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_command(command: str) -> list[tuple]:
        output_path = tmp_path_factory.mktemp("result") / "rows"
        main(f"{command} --save {output_path} --show 0".split())
        return rows_of(spark.read.parquet(str(output_path)))

    return run_command


def test_list_prints_every_job_with_a_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_job_accepts_parameters_and_resumes_from_checkpoint(tmp_path, result_of):
    command = f"run early_firing_sum --data {tmp_path} --folder {tmp_path}/job --set early_only=true"
    append_readings(tmp_path, [(0, 0, 1)])
    assert result_of(f"{command} --mode catch-up") == []
    append_readings(tmp_path, [(1, 1, 2)])
    assert result_of(f"{command} --mode finish") == [(0, "EARLY", 300_000, 3)]


def test_string_parameter_is_not_parsed_as_json(tmp_path, result_of):
    append_file(tmp_path, "text_files", [{"body": "1 2 1"}])
    assert result_of(f"run word_total --data {tmp_path} --set rule=[1]") == [(2,)]


def test_rows_are_printed_only_when_the_job_runs_to_completion(spark, tmp_path, capsys):
    append_events(tmp_path, "message_log", [0], msg_value="1")
    command = f"run prefix_messages --data {tmp_path} --folder {tmp_path}/job"
    main(f"{command} --mode live --seconds 1".split())
    assert capsys.readouterr().out == ""
    main(f"{command} --mode catch-up".split())
    assert capsys.readouterr().out.count("processed 1") == 1


def test_rejects_folder_owned_by_another_job(empty_dir, tmp_path, result_of, capsys):
    result_of(f"run prefix_messages --data {empty_dir} --folder {tmp_path}")
    with pytest.raises(SystemExit):
        result_of(f"run keyed_log_decode --data {empty_dir} --folder {tmp_path}")
    assert "belongs to prefix_messages" in capsys.readouterr().err


def test_relay_stops_at_timeout_and_resumes_by_job_name_and_id(spark, tmp_path):
    command = (
        f"relay --job-name copy --job-id 1 --input {tmp_path}/message_log.parquet "
        f"--output {tmp_path}/out --folder {tmp_path}/state --seconds 3"
    )
    for batch_id, text in enumerate(["hello", "polygenelubricants"]):
        append_events(tmp_path, "message_log", [batch_id], msg_value=text)
        # On a slow machine the timeout may expire mid-batch, which must not affect the result.
        for _ in range(20):
            if not (tmp_path / f"out/batch={batch_id}").exists():
                main(command.split())
    relayed_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows_of(relayed_df.select("log_offset", "out_key")) == [(0, "2"), (1, "-8")]


def test_daily_counts_processes_only_the_requested_day(tmp_path, result_of):
    append_events(
        tmp_path, "page_view_log", [86_399_999, 86_400_000, 172_800_000], page_id=7
    )
    counts = result_of(
        f"daily-counts 1970-01-02 --data {tmp_path} --folder {tmp_path}/counts"
    )
    assert counts == [(86_400_000, 7, 1, 1)]


def test_count_words_and_watch_read_text_files(tmp_path, result_of):
    filename = "a b+c%.txt"
    (tmp_path / filename).write_text("It's a\ntest.")
    assert result_of(f"count-words {tmp_path}") == [(3,)]
    assert result_of(f"watch {tmp_path}") == [
        (filename, 1, "It's a"),
        (filename, 2, "test."),
    ]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("word_total --mode live", "batch job"),
        ("word_total --set colour=red", "no parameter colour"),
        ("word_total --set data_dir=elsewhere", "no parameter data_dir"),
        ("page_view_settings_strict --set quarantine=False", "quarantine takes JSON"),
        ("tagged_union --folder somewhere", "stores nothing"),
        ("prefix_messages --mode catch-up", "needs a --folder"),
    ],
)
def test_rejects_invalid_options(spark, capsys, options, complaint):
    with pytest.raises(SystemExit):
        main(f"run {options} --data nowhere".split())
    assert complaint in capsys.readouterr().err
