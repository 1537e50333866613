"""Tests for fuzzy record linkage on synthetic data with known ground truth."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from lapseguard.matching.linkage import investigator_fuzzy_linkage
from lapseguard.sources.readers import scan_table
from tests.building import make_investigator, make_table_df
from tests.comparing import values

TO_CYRILLIC = str.maketrans("abvgdeziklmnoprstu", "абвгдезиклмнопрсту")

NAME_VARIANTS = {
    "abbreviated": lambda given, surname: f"{given[0]}. {surname}",
    "reordered": lambda given, surname: f"{surname}, {given}",
    "swapped": lambda given, surname: f"{surname} {given}",
    "swapped and abbreviated": lambda given, surname: f"{surname} {given[0]}.",
    "transliterated": lambda given, surname: f"{given} {surname}".translate(
        TO_CYRILLIC
    ),
    "accented": lambda given, surname: f"{given} {surname} (guest)".replace("e", "é"),
    "misspelt": lambda given, surname: f"{given} {surname}h",
}


def generate_person_records():
    """Generate (person_id, kind, name, address) records; only misspelt duplicates keep their address."""
    rng = Random(6)

    def random_word(num_syllables):
        return "".join(map(rng.choice, ["bvgdzlmnprt", "aeiou"] * num_syllables))

    given_names = [random_word(2) for _ in range(300)]
    records = []
    for person_id in range(1500):
        given = rng.choice(given_names)
        surname = random_word(3)
        address = (
            "office@example.org"
            if person_id % 3 == 0
            else f"user{person_id}@example.org"
        )
        records.append((person_id, "original", f"{given} {surname}".title(), address))
        if person_id % 3 == 1:
            kind = rng.choice(list(NAME_VARIANTS))
            address = address if kind == "misspelt" else f"moved{person_id}@example.org"
            records.append(
                (person_id, kind, NAME_VARIANTS[kind](given, surname).title(), address)
            )
    for i in range(150):
        name = rng.choice(["Jon", "Jan", "Ann"]) + rng.choice([" Smith", " Lee"])
        records.append((-1 - i, "namesake", name, f"other{i}@example.org"))
    return records


def get_pairs_within_groups(group_ids):
    indices_by_group = defaultdict(list)
    for index, group_id in enumerate(group_ids):
        indices_by_group[group_id].append(index)
    return {
        pair
        for indices in indices_by_group.values()
        for pair in combinations(indices, 2)
    }


@pytest.fixture(scope="module")
def linked_pairs(spark):
    rows = [
        make_investigator(n, name, address)
        for n, (_, _, name, address) in enumerate(generate_person_records())
    ]
    source = {"investigators": make_table_df(spark, "investigators", rows)}
    assignments = values(
        investigator_fuzzy_linkage(spark, source), "investigator_id", "person_id"
    )
    return get_pairs_within_groups(person_id for _, person_id in assignments)


@pytest.mark.parametrize("kind", NAME_VARIANTS)
def test_recall_meets_threshold_for_each_name_variant(linked_pairs, kind):
    records = generate_person_records()
    true_pairs = get_pairs_within_groups(record[0] for record in records)
    expected_pairs = {pair for pair in true_pairs if records[pair[1]][1] == kind}
    assert len(expected_pairs & linked_pairs) >= 0.9 * len(expected_pairs) > 0


def test_precision_meets_threshold_with_shared_names_and_mailboxes(linked_pairs):
    true_pairs = get_pairs_within_groups(
        record[0] for record in generate_person_records()
    )
    assert len(linked_pairs - true_pairs) <= 0.01 * len(linked_pairs)


@pytest.mark.parametrize("repeats_renew", [False, True])
def test_date_and_address_mismatches_override_name_match_unless_common_in_duplicates(
    spark, repeats_renew
):
    rows = [
        make_investigator(n, name, address, apl=n if repeats_renew else person_id)
        for n, (person_id, _, name, address) in enumerate(generate_person_records())
    ]
    rows += [
        make_investigator(-2, "Quentin Wojciechowski", "one@example.org", 1, 2, 3),
        make_investigator(-1, "Q. Wojciechowski", "another@example.org", 4, 5, 6),
    ]
    source = {"investigators": make_table_df(spark, "investigators", rows)}
    pair = investigator_fuzzy_linkage(spark, source).filter("investigator_id < 0")
    assert values(pair, "person_id") == [-2, -2 if repeats_renew else -1]


@pytest.mark.parametrize("dataset", ["awkward_data", "empty_data"])
def test_every_record_is_assigned_exactly_one_person_id(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    assignments = investigator_fuzzy_linkage(spark, source).filter(
        "person_id <= investigator_id"
    )
    investigators = scan_table(spark, source, "investigators")
    assert values(assignments, "investigator_id") == values(
        investigators, "investigator_id"
    )
