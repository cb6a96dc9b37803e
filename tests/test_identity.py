"""Tests for account linking and duplicate detection. All people and addresses are fictional."""

import random
from itertools import cycle

from tests.support import customer, make_customers_df, run_sql, values
from wearmart.operators.identity import (
    group_linked_accounts,
    find_duplicate_registrations,
)
from wearmart.queries.customers import duplicate_customer_match


def test_long_device_chain_and_shared_email_each_form_one_group(spark, split_hot_keys):
    chained_users = [f"chain-{i:03d}" for i in range(120)]
    random.Random(0).shuffle(chained_users)
    rows = [
        customer(user, f"p{i + offset}")
        for i, user in enumerate(chained_users)
        for offset in (0, 1)
    ]
    rows += [
        customer(f"desk-{i:03d}", f"d{i}", email="desk@example.com") for i in range(200)
    ]
    groups_df = group_linked_accounts(
        make_customers_df(spark, [*rows, customer("alone", "own")])
    )
    group_sizes_df = groups_df.groupBy("group_user_id", "group_size").count()
    assert values(group_sizes_df, *group_sizes_df.columns) == [
        ("alone", 1, 1),
        ("chain-000", 120, 120),
        ("desk-000", 200, 200),
    ]


def test_matches_name_typos_and_formatting_variants(spark):
    name_variants = [
        ("Marta Kowalska", "Marta Kowalka"),
        ("Henrik Lindqvist", "Lindqvist, Henrik"),
        ("Zoë Fontaine", "ZOË  FONTAINE \U0001f9be"),
        ('Robert "Bob" Achterberg', "Robert Achterbreg"),
        ("Дарья Волкова", "Дарья\nВолкава"),
        ("Sam O'Brannigan", "Sam Branigan"),
    ]
    rows = [
        customer(f"u{i}-{j}", f"p{i}-{j}", name, country=country)
        for i, names in enumerate(name_variants)
        for j, (name, country) in enumerate(zip(names, ["DE", " de"], strict=True))
    ]
    duplicates_df = find_duplicate_registrations(make_customers_df(spark, rows))
    assert values(duplicates_df, "user_id", "duplicate_of", "evidence") == [
        (f"u{i}-1", f"u{i}-0", "country") for i in range(len(name_variants))
    ]


def test_relatives_namesakes_and_blank_names_are_not_matched(spark, split_hot_keys):
    rows = [
        customer("parent", "shared", "Ingrid Halvorsen", "family@example.com", "NO"),
        customer("child", "shared", "Tobias Halvorsen", "family@example.com", "NO"),
        customer("blank-1", "b1", "", "family@example.com"),
        customer("blank-2", "b2", " \U0001f9be", "family@example.com"),
        customer("two-devices", "t1", "Noor Haddad"),
        customer("two-devices", "t2", "Noor Hadad"),
        customer("here", "h1", "Priya Raman", "priya@example.com", "IN"),
        customer("there", "h2", "Priya Raman", "raman@example.com", "CA"),
        *(
            customer(f"common-{i:02d}", f"c{i}", "Jo Smith", f"jo{i}@example.com", "US")
            for i in range(60)
        ),
        customer("common-again", "c-again", "Jo Smyth", "JO7@second.example"),
    ]
    duplicates_df = find_duplicate_registrations(make_customers_df(spark, rows))
    assert values(duplicates_df, "user_id", "duplicate_of", "evidence") == [
        ("common-again", "common-07", "mailbox")
    ]


def test_matches_three_duplicate_accounts_but_not_shared_surname_or_role_mailbox(spark):
    rows = [
        *(
            customer(f"marta-{i}", f"m{i}", "Marta Kowalska", country="PL")
            for i in range(3)
        ),
        customer("mia", "p1", "Mia Berg", "berg@example.com"),
        customer("tom", "p2", "Tom Berg", "berg@example.com"),
        customer("anna", "p3", "Anna Berg", "info@clinic-a.example"),
        customer("nina", "p4", "Nina Borg", "info@other-b.example"),
    ]
    duplicates_df = find_duplicate_registrations(make_customers_df(spark, rows))
    assert values(duplicates_df, "user_id", "duplicate_of") == [
        (f"marta-{i}", "marta-0") for i in (1, 2)
    ]


def test_same_name_and_email_match_regardless_of_group_size(spark, split_hot_keys):
    group_sizes = {"five": 5, "six": 6, "many": 200}
    rows = [
        customer(
            f"{group}-{i:03d}",
            f"{group}{i}",
            "Nina Berg",
            format_email(f" {group}@example.com"),
        )
        for group, size in group_sizes.items()
        for i, format_email in zip(range(size), cycle([str.strip, str.upper]))
    ]
    rows.append(customer("a-relative", "r", "Anna Berg", "six@example.com"))
    rows += [
        customer(f"jo-{i}", f"j{i}", "Jo Smith", f"jo@host{i}.example")
        for i in range(6)
    ]
    rows += [customer(f"li-{i}", f"l{i}", "Li Wang", "unknown") for i in range(6)]
    duplicates_df = find_duplicate_registrations(make_customers_df(spark, rows))
    assert values(duplicates_df, "user_id", "duplicate_of", "score") == sorted(
        (f"{group}-{i:03d}", f"{group}-000", 1.0)
        for group, size in group_sizes.items()
        for i in range(1, size)
    )


def test_finds_all_brute_force_matches(spark, sample_dir):
    brute_force_matches = run_sql(
        """SELECT DISTINCT b.user_id, a.user_id AS duplicate_of FROM crm_users a, crm_users b
        WHERE a.user_id < b.user_id AND length(a.client_name) > 5 AND a.country = b.country
            AND levenshtein(a.client_name, b.client_name) <= 1""",
        sample_dir,
    )
    expected = {tuple(row.values()) for row in brute_force_matches.to_pylist()}
    actual = set(
        values(duplicate_customer_match(spark, sample_dir), "user_id", "duplicate_of")
    )
    assert expected and expected <= actual
