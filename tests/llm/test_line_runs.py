"""Test line-run deduplication against a brute-force comparison of all start positions."""

import random
import re
from os.path import commonprefix

from panewise.llm import frames, line_runs
from panewise.llm.line_runs import remove_repeated_lines
from panewise.session import materialize
from tests.comparing import rows_of
from tests.llm.texts import EDGE_CASE_ROWS


def expected_line_deduplication(
    documents: list[list[str]], min_lines: int, min_chars: int
) -> list[tuple]:
    suffixes = [
        (doc, i, lines[i:])
        for doc, lines in enumerate(documents)
        for i in range(len(lines))
    ]
    removed, runs = ([[] for _ in documents] for _ in range(2))
    for index, (doc, line, suffix) in enumerate(suffixes):
        shared_runs = [commonprefix([suffix, other]) for _, _, other in suffixes]
        eligible = [
            len(run) >= min_lines or len("".join(run)) >= min_chars
            for run in shared_runs
        ]
        sizes = [
            len(run) * is_eligible for run, is_eligible in zip(shared_runs, eligible)
        ]
        removed[doc] += range(line, line + max(sizes[:index], default=0))
        longest = max(sizes[:index] + sizes[index + 1 :])
        if longest and all(
            line + longest > run["line"] + run["lines"] for run in runs[doc]
        ):
            runs[doc].append({"line": line, "lines": longest})
    return [
        (
            doc,
            "\n".join(x for i, x in enumerate(lines) if i not in dropped),
            sorted(set(dropped)),
            doc_runs,
        )
        for doc, (lines, dropped, doc_runs) in enumerate(zip(documents, removed, runs))
    ]


def test_removes_later_duplicates_and_reports_maximal_runs(corpus):
    rng = random.Random(0)
    source = rng.choices(["a", "b", "c", "d", "medium", "a rather long line"], k=70)
    documents = [["z"] * 7, source[:14], source[:13] + ["a", "a"], source[:14]]
    for i in range(25):
        excerpts = [
            source[start:][: rng.randrange(8)] for start in rng.sample(range(70), 2)
        ]
        documents.append([*excerpts[0], *[f"own {i}"] * rng.randrange(2), *excerpts[1]])
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(documents)]
    result_df = remove_repeated_lines(corpus(rows[::-1]), min_lines=3, min_chars=12)
    actual = rows_of(
        result_df.select("doc_id", "clean_text", "removed_lines", "repeated_runs")
    )
    assert actual == expected_line_deduplication(documents, 3, 12)


def test_deduplicates_short_runs_regardless_of_frequency(corpus):
    notice = "Share this page with a friend."
    documents = [[f"own {i}", notice, f"end {i}"] for i in range(25)]
    documents += [["Of.", "x", "a", "b"], ["a", "b", "y", "Of."], ["z"] * 3]
    rng = random.Random(0)
    documents += [rng.choices("abcdefgh", k=4) for _ in range(10)]
    result_df = remove_repeated_lines(corpus([*enumerate(map("\n".join, documents))]))
    actual = rows_of(
        result_df.select("doc_id", "clean_text", "removed_lines", "repeated_runs")
    )
    assert actual[24] == (24, "own 24\nend 24", [1], [{"line": 1, "lines": 1}])
    assert actual[26][1] == "y"
    assert actual == expected_line_deduplication(documents, 1, 1)


def test_handles_edge_cases_and_blank_lines_without_python_udfs(
    corpus, monkeypatch, capsys
):
    def explain_and_materialize(df, purpose):
        df.explain()
        return materialize(df, purpose)

    for module in (frames, line_runs):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    notice = "This notice is long enough to count as a run all by itself."
    rows = [
        (1, f"\nfirst\r\n  {notice}\r\n \n\nlast\n"),
        (None, notice),
        (2, f"{notice}\n"),
    ]
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    result_df = remove_repeated_lines(
        corpus([*rows, (3, f"{long_text}\n{notice}"), *EDGE_CASE_ROWS])
    )
    # Filtering the result must not cause the long text to be re-split once per line.
    result_df = result_df.where("lines = 'lines' AND NOT clean_text <=> 'other'")
    expected = [
        (1, "\nfirst\r\nlast\n"),
        (None, notice),
        (2, ""),
        (3, long_text),
        *EDGE_CASE_ROWS,
    ]
    assert rows_of(result_df.select("doc_id", "clean_text")) == rows_of(expected)
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
