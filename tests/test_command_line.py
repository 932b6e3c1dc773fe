"""The command line refreshes the same history from the raw export and from a clean table."""

from __future__ import annotations

from inboxlens.__main__ import main
from inboxlens.sources.versioned import VersionedTable


def test_refresh_from_raw_and_clean_tables(spark, sf0001, tmp_path):
    main(["ingest", "--tables", sf0001, "--clean", f"{tmp_path}/clean", "--quarantine", f"{tmp_path}/set-aside"])
    when = ["--tables", sf0001, "--as-of", "2024-04-20T12:00:00", "--start", "2024-01-01", "--end", "2024-04-01", "--zone", "Asia/Tokyo"]
    main(["refresh", *when, "--history", f"{tmp_path}/raw"])
    main(["refresh", *when, "--history", f"{tmp_path}/from-clean", "--clean", f"{tmp_path}/clean"])
    raw, clean = (sorted(map(tuple, VersionedTable(spark, f"{tmp_path}/{n}").read().collect()), key=str) for n in ("raw", "from-clean"))
    assert len(raw) == 2 and raw == clean
    assert "04-20-2024" in raw[0]
