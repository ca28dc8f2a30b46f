"""Test fuzzy customer matching on synthetic data with known ground truth."""

import random
from collections import defaultdict

import pytest

from tests.support import (
    row_multiset,
    make_dataframe,
    row,
    collect_rows,
    run_sql,
    settings,
)
from tillbook.mining.matching import fuzzy_customer_matching
from tillbook.star.model import SalesModel, read_model
from tillbook.star.sql import WITH_STAR


def _random_name_variant(rng, name):
    given, family = name.split()
    mojibake = name.encode().decode("latin-1")
    return rng.choice(
        [name.upper(), f"{family}, {given}", mojibake, name.replace("é", "ie")]
    )


def _random_word(rng):
    syllables = [rng.choice("bdfgklmnprstvz") + rng.choice("aéiou") for _ in range(3)]
    return "".join(syllables).title()


def _random_profile(rng):
    city = rng.randrange(200)
    return {
        "city": f"Town {city}",
        "postal_code": f"{city}-0",
        "segment": rng.choice("ABC"),
    }


def _generate_customers(rng):
    """Generate 900 buyers: 150 have duplicate accounts and 150 reuse an unrelated buyer's name."""
    rows = []
    for buyer in range(750):
        name = f"{_random_word(rng)} {_random_word(rng)}"
        profile = _random_profile(rng)
        rows.append(row(customer_id=f"B{buyer}/1", customer_name=name, **profile))
        if buyer < 150:
            if rng.random() < 0.3:
                profile["postal_code"] += "1"
            name_variant = _random_name_variant(rng, name)
            rows.append(
                row(customer_id=f"B{buyer}/2", customer_name=name_variant, **profile)
            )
        elif buyer < 300:
            rows.append(
                row(
                    customer_id=f"N{buyer}/1",
                    customer_name=name,
                    **_random_profile(rng),
                )
            )
    return rows


def test_links_duplicate_accounts_but_not_distinct_buyers_with_same_name(spark):
    rows = [
        *_generate_customers(random.Random(0)),
        row(customer_id=" b700/1", customer_name=None),
    ]
    matched = fuzzy_customer_matching(SalesModel(make_dataframe(spark, rows))).collect()
    links = [record[:2] for record in matched if record.customer_id != record.master_id]
    correct = [
        ids for ids in links if len({i.strip().upper().split("/")[0] for i in ids}) == 1
    ]
    assert len(correct) >= 0.95 * 151 and len(correct) >= 0.97 * len(links)
    assert ("B700/1", " b700/1", 2, 1.0, 10, 20) in matched


def test_links_relocated_buyers_by_rare_name_regardless_of_partition_count(spark):
    rng = random.Random(1)
    common_tokens = [_random_word(rng) for _ in range(40)]
    names = [" ".join(rng.sample(common_tokens, 2)) for _ in range(700)]
    names += [f"{_random_word(rng)} {_random_word(rng)}" for _ in range(700)]
    rows = [
        row(customer_id=f"{i}/1", customer_name=name, **_random_profile(rng))
        for i, name in enumerate(names)
    ]
    for i in range(680, 800):
        relocated = {
            "customer_id": f"{i}/2",
            "city": f"Far {i}",
            "postal_code": f"F{i}",
        }
        rows.append(
            rows[i] | relocated | {"customer_name": _random_name_variant(rng, names[i])}
        )
    # Make an unrelated name the most frequent one for this customer ID.
    rows += [rows[-1] | {"customer_name": "Aa Trading", "row_id": i} for i in range(5)]

    results = []
    for partitions in ("4", "200"):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            results.append(
                row_multiset(
                    fuzzy_customer_matching(SalesModel(make_dataframe(spark, rows)))
                )
            )
    assert results[0] == results[1]
    links = [
        (customer, master) for customer, master, *_ in results[0] if customer != master
    ]
    correct = [
        customer
        for customer, master in links
        if customer.split("/")[0] == master.split("/")[0]
    ]
    assert (
        len(correct) >= 0.8 * 120
        and len(correct) >= 0.95 * len(links)
        and "799/2" in correct
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.usefixtures("as_if_large")
def test_each_customer_is_in_one_cluster_and_sales_reconcile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matched = fuzzy_customer_matching(read_model(spark, data_dir))
    totals = run_sql(f"{WITH_STAR} SELECT customer_id, total FROM spend", data_dir)
    assert sorted(collect_rows(matched.select("customer_id", "total_sales"))) == sorted(
        collect_rows(totals)
    )
    clusters = defaultdict(list)
    for record in matched.collect():
        clusters[record.master_id].append(record)
    for master_id, members in clusters.items():
        cluster_sales = sum(member.total_sales or 0 for member in members)
        assert master_id == min(member.customer_id for member in members)
        assert {(m.cluster_size, m.buyer_sales or 0) for m in members} == {
            (len(members), cluster_sales)
        }
