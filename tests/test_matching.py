"""Tests for fuzzy matching of customers and product names. All names, emails and typos are synthetic."""

import random

from tallyhouse.customers.matching import match_customers
from tallyhouse.customers.queries import fuzzy_customer_matching
from tallyhouse.products.queries import product_name_suggestions
from tallyhouse.schemas import RAW_CUSTOMERS
from tests.compare import assert_same_rows, edit_distance, collect_rows, run_named_sql
from tests.datasets import create_dataframe, write_tables


def customers(spark, records):
    return create_dataframe(
        spark, [(*record, None, None) for record in records], RAW_CUSTOMERS
    )


def test_each_match_rule_links_duplicates_without_false_positives(spark):
    duplicates = [
        ("A1", "Irène Borisova", "irene.b@host.example"),
        ("A2", "Borisova, Irene", " IRENE.B@HOST.EXAMPLE"),
        ("A3", "Ирене Борисова", "irene.bhost.example"),
        ("A4", "Irene Borsiova", "ireneb@hostexample"),
        ("A5", "Irene Borisovva", "irene.b@"),
        ("B1", "Omar Quill", "oq@host.example"),
        ("B2", None, "oq@host.example"),
        ("D1", "Zebulon Xanthe", "zx@host.example"),
        ("D2", "xanthe zebulon", "no-email"),
        ("L1", "é" * 300_000, "long@host.example"),
        ("L2", "E" * 300_000, "long@host.example"),
        ("M1", "Maria Lopez", "maria@host.example"),
        ("M2", "Maria Lopez", "maria@hsot.example"),
        ("P1", "Paul Reed", "pr@host.example"),
        ("P2", "Paul Reed\nc/o the front desk", "pr@host.example"),
        ("Q1", "".join(map(str, range(150))), "digits@host.example"),
        (
            "Q2",
            "".join(map(str, range(150))).replace("140", "14x"),
            "digits@host.example",
        ),
    ]
    same_name_emails = ["u@one.example", "u@two.example", "u@", "p@x.example", None]
    surnames = ["Smith", "Kowalski", "Okafor", "Nguyen", "Haddad", "Berg"]
    shared_email_names = [
        f"{first}\n{last}"
        for first in ("Anna", "Pedro", "Mei", "Tomasz", "Ruth")
        for last in surnames
    ]
    non_matches = [
        *[
            (f"T{n}", name, "till@shop.example")
            for n, name in enumerate(["Ann Lee", "Bo Lee", None])
        ],
        *[
            (f"S{n}", name, "counter@shop.example")
            for n, name in enumerate(shared_email_names)
        ],
        *[
            (f"H{n}", f"Kim Ray{n // 2}", f"kim{n // 2}@mail{n % 2}.example")
            for n in range(20)
        ],
        *[(f"N{n}", "Uma Pike", email) for n, email in enumerate(same_name_emails)],
        *[
            ("J1", "John Smith", "js@host.example"),
            ("J2", "John Smith", None),
            (None, "Omar Quill", "oq@host.example"),
        ],
        *[
            (f"F{n}", f"John No{n}" if n % 2 else f"No{n} Smith", f"f{n}@host.example")
            for n in range(1000)
        ],
    ]
    assert_same_rows(
        match_customers(customers(spark, duplicates * 2 + non_matches)),
        [
            *[(f"A{n}", "A1", 5, "same_address") for n in range(1, 5)],
            ("A5", "A1", 5, "same_mailbox"),
            *[(f"B{n}", "B1", 2, "only_holder") for n in (1, 2)],
            *[(f"D{n}", "D1", 2, "rare_name") for n in (1, 2)],
            *[(f"M{n}", "M1", 2, "similar_host") for n in (1, 2)],
            *[(f"P{n}", "P1", 2, "added_aside") for n in (1, 2)],
            *[(f"Q{n}", "Q1", 2, "same_address") for n in (1, 2)],
            *[(f"L{n}", "L1", 2, "same_address") for n in (1, 2)],
        ],
    )


def test_matches_corrupted_duplicates_in_sample_data(spark, sample_dir, tmp_path):
    rng = random.Random(8)
    customers_pdf = (
        run_named_sql(sample_dir, "clean_customers")
        .query("is_valid_email")
        .dropna(subset=["customer_id", "name"])
    )
    customers_pdf = customers_pdf[
        ~customers_pdf.email.str.replace(r"\.|@.*", "", regex=True).duplicated(
            keep=False
        )
    ]
    originals = list(
        customers_pdf[["customer_id", "name", "email"]].itertuples(
            index=False, name=None
        )
    )

    def corrupt_record(customer_id, name, email):
        index = rng.randrange(len(name))
        names = [
            name[:index] + name[index + 1 :],
            " ".join(reversed(name.split(" "))),
            name.upper(),
        ]
        emails = [
            email.replace("@", ""),
            email.replace(".", ""),
            email.split("@")[0] + "@",
        ]
        return f"{customer_id}+", rng.choice(names), rng.choice(emails)

    duplicates = [corrupt_record(*record) for record in rng.sample(originals, 300)]
    data_dir = write_tables(
        tmp_path,
        customers_raw=[(*record, None, None) for record in originals + duplicates],
    )
    matches = {
        row[:2]
        for row in collect_rows(fuzzy_customer_matching(spark, data_dir))
        if row[0] != row[1]
    }
    assert matches <= {
        (duplicate_id, duplicate_id[:-1]) for duplicate_id, _, _ in duplicates
    }
    assert len(matches) >= 0.97 * len(duplicates)


def test_suggests_nearest_product_name_by_edit_distance(spark, tmp_path):
    names = [
        "Wok",
        "Wok",
        "wok ",
        "Woe",
        "Café Mug",
        "🛒 Cart",
        "a",
        " ",
        "x" * 300 + "yz",
    ]
    texts = [
        "WOK",
        " Wo",
        "Wk",
        "Wk",
        "cafe mug",
        "Cafe Mgu",
        "Cart",
        "\t",
        "zz",
        "zzz",
        "x" * 300,
        "x" * 299,
        "Wok",
    ]
    data_dir = write_tables(
        tmp_path,
        products=[("P", name, None, None) for name in [*names, None, "NA"]],
        orders_raw=[
            ("O", None, text, None, None, None) for text in [*texts, None, "NA"]
        ],
    )

    def find_nearest_name(text):
        distance, name = min(
            (edit_distance(text.strip().lower(), name.strip().lower()), name)
            for name in names
        )
        return (name, distance) if distance <= 2 else (None, None)

    expected = [
        (text, texts.count(text), *find_nearest_name(text))
        for text in set(texts) - set(names)
    ]
    assert_same_rows(product_name_suggestions(spark, data_dir), expected)
