"""The command line runs a full review and answers requests on a small folder."""

from __future__ import annotations

import tempfile

from casequeue.__main__ import main

from fixture_rows import edge_payments


def test_full_run_and_query(spark, capsys):
    folder = tempfile.mkdtemp(prefix="casequeue-cli-")
    edge_payments(spark).write.parquet(f"{folder}/payments.parquet")
    main(["full-run", "--data", folder, "--out", f"{folder}/out"])
    out = capsys.readouterr().out
    assert "queue_balance_anomaly_enriched|7" in out.replace(" ", "")
    main(["query", "top_cases", "--data", folder, "--show", "5"])
    assert "C1715283297" in capsys.readouterr().out


def test_load_csv_and_answer_requests(spark, capsys):
    import datetime
    import os

    from casequeue import schemas
    from fixture_rows import EDGE_CSV

    folder = tempfile.mkdtemp(prefix="casequeue-cli-")
    os.makedirs(f"{folder}/landing")
    with open(f"{folder}/landing/edge.csv", "w") as fh:
        fh.write(EDGE_CSV)
    main(["load-csv", "--landing", f"{folder}/landing", "--out", f"{folder}/loaded"])
    assert "loaded 34 rows, quarantined 0 lines" in capsys.readouterr().out

    edge_payments(spark).write.parquet(f"{folder}/payments.parquet")
    at = datetime.datetime(2026, 5, 2, 9, 0)
    # Made-up requests: a queued case typed with blanks, a case outside the queue,
    # a day that is not a day start, and a request with no account.
    requests = [(1, at, "analyst_a", " F ", 0, None), (2, at, "analyst_a", "E", 0, "big drain"),
                (3, at, "analyst_b", "G", 1, None), (4, at, "analyst_b", None, 0, None)]
    spark.createDataFrame(requests, schemas.REVIEW_REQUESTS).write.parquet(f"{folder}/review_requests.parquet")
    main(["full-run", "--data", folder, "--out", f"{folder}/out"])
    capsys.readouterr()
    main(["requests", "--data", folder, "--out", f"{folder}/out"])
    out = capsys.readouterr().out.replace(" ", "")
    for status in ("|QUEUED|2|2|2|", "|NOT_QUEUED|", "|NOT_DAY_START|", "|MISSING_KEY|"):
        assert status in out


def test_from_csv_to_queue_and_one_case(spark, capsys):
    import os

    from fixture_rows import EDGE_CSV

    folder = tempfile.mkdtemp(prefix="casequeue-cli-")
    os.makedirs(f"{folder}/landing")
    with open(f"{folder}/landing/edge.txt", "w") as fh:
        fh.write(EDGE_CSV)
    main(["review-csv", "--landing", f"{folder}/landing", "--out", f"{folder}/out"])
    assert "queue_balance_anomaly_enriched|NULL|NULL|7.0" in capsys.readouterr().out.replace(" ", "")
    edge_payments(spark).write.parquet(f"{folder}/payments.parquet")
    main(["case", "--data", folder, "--account", " C1715283297 ", "--day", "264"])
    shown = capsys.readouterr().out.splitlines()
    assert [line.split("\t")[0] for line in shown] == ["CONTEXT", "EVIDENCE"]
    main(["case", "--data", folder, "--account", "E", "--day", "0"])
    assert "no queued case" in capsys.readouterr().out
