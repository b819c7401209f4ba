"""The command line lists every published query with its purpose."""

from __future__ import annotations

from civicledger.__main__ import main, published_queries


def test_list_names_every_query(capsys):
    main(["list"])
    out = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in out}
    assert names == set(published_queries())
    assert all(len(line.split(maxsplit=1)) == 2 for line in out)  # every query has a one-line purpose
