"""Tests for template discovery on a synthetic log in a format unknown to the library."""

from random import Random

import pytest

from lapseguard.logs.templates import (
    END,
    RARE_TEMPLATE,
    log_template_discovery,
    merge_forms,
)
from lapseguard.sources.readers import scan_table
from tests.building import make_df, log_file
from tests.comparing import values


def generate_backup_log(runs, cut_short):
    rng, lines, start_lines = Random(7), [], []
    for run_index in range(runs):
        start_lines.append(len(lines) + 1)
        lines.append(
            f"BEGIN backup {run_index} of {rng.choice(['north', 'south', 'east'])} site"
        )
        for _ in range(3):
            owner = "".join(rng.choices("abcdefgh", k=8))
            lines += [
                f"copied {rng.randrange(900)} files for {owner} {owner[::-1]} today",
                "",
            ]
        if run_index != cut_short:
            lines.append("all tapes are rewound")
    return lines, start_lines[cut_short]


def test_discovers_templates_and_flags_truncated_run(spark, tables):
    lines, truncated_run_start = generate_backup_log(runs=200, cut_short=77)
    rows = log_file("backup.log", lines) + log_file("other.log", ["copi"])
    findings_df = log_template_discovery(
        spark, tables(log_lines=rows + rows[:50]), run_marker="BEGIN"
    )
    assert values(findings_df.filter("finding = 'template'"), "template", "lines") == [
        (RARE_TEMPLATE, 1),
        ("BEGIN backup <*> of <*> site", 200),
        ("all tapes are rewound", 199),
        ("copied <*> files for <*> today", 600),
    ]
    unusual_runs_df = findings_df.filter("finding = 'unusual_run'")
    assert values(unusual_runs_df, "start_line", "next_template") == [
        (truncated_run_start, END)
    ]


def test_small_template_set_covers_most_office_log_lines(spark, office_data):
    templates_df = log_template_discovery(spark, office_data).filter(
        "finding = 'template'"
    )
    line_counts = dict(values(templates_df, "template", "lines"))
    assert "SENT at <*> to: <*> name: <*> cert: <*> expiry: <*>" in line_counts
    assert "STARTED at <*> rule: <*> horizon: <*>" in line_counts
    assert len(line_counts) <= 20
    assert line_counts[RARE_TEMPLATE] <= 0.02 * sum(line_counts.values())


@pytest.mark.parametrize("dataset", ["awkward_data", "empty_data"])
def test_counts_each_non_blank_line_once(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    templates_df = log_template_discovery(spark, source).filter("finding = 'template'")
    lines = {
        row
        for row in scan_table(spark, source, "log_lines").collect()
        if row.line.strip()
    }
    assert sum(values(templates_df, "lines")) == len(lines)


def test_merge_forms_requires_three_variants_regardless_of_length(spark):
    link_variants = ["link is up", "link is down"]
    disk_variants = [
        "disk is full now",
        "disk is gone now",
        f"disk is {'very ' * 40}slow now",
    ]
    forms_df = make_df(
        spark,
        "form string",
        [[form] for form in (*link_variants, *disk_variants, "disk was swapped")],
    )
    unmerged = {form: form for form in (*link_variants, "disk was swapped")}
    assert dict(merge_forms(forms_df).collect()) == unmerged | dict.fromkeys(
        disk_variants, "disk is <*> now"
    )


@pytest.mark.parametrize("others", [5000, 60_000])
def test_discovers_infrequent_templates_regardless_of_log_size(spark, tables, others):
    lines = ["STARTED", *(f"copied {number} files" for number in range(others))]
    lines += [f"ABORTED disk {number} is full" for number in range(50)]
    lines += [f"copied nothing since tape {number} tore" for number in range(50)]
    lines += ["STARTED", "copied 1 files", "smoke from rack 7"]
    findings_df = log_template_discovery(
        spark, tables(log_lines=log_file("backup.log", lines))
    )
    line_counts = dict(
        values(findings_df.filter("finding = 'template'"), "template", "lines")
    )
    assert line_counts["ABORTED disk <*> is full"] == 50
    assert line_counts["copied nothing since tape <*> tore"] == 50
    assert "smoke from rack <*>" in values(
        findings_df.filter("finding = 'unusual_run'"), "next_template"
    )
