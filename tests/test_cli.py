"""The command line lists the reports and runs one."""

from __future__ import annotations

from tillroll.__main__ import main
from tillroll.plans.suite import REPORTS


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(REPORTS)
