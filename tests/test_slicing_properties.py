"""Slicing against a plain-Python filter, for random filter combinations."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bloomstar.operators import slicing
from tests.fixtures import load_star

CHANNELS = ["web", "store", "Web", None]
CATEGORIES = ["Standard", "Luxury", None]
COUNTRIES = ["Spain", "Ecuador", None]
DATES = [None, dt.date(2025, 1, 5), dt.date(2025, 2, 1), dt.date(2025, 2, 28), dt.date(2026, 1, 31)]


@pytest.fixture(scope="module")
def star_rows(spark, tmp_path_factory):
    star = load_star(spark, str(tmp_path_factory.mktemp("slice"))).star.cache()
    return star, star.collect()


def keep(values, v):
    return values is None or v in values


def py_slice(rows, start, end, channels, categories, countries):
    out = []
    for r in rows:
        if start is not None and (r.order_date is None or r.order_date < start):
            continue
        if end is not None and (r.order_date is None or r.order_date > end):
            continue
        if keep(channels, r.channel) and keep(categories, r.category) and keep(countries, r.country):
            out.append((r.order_id, r.sku, r.quantity))
    return sorted(out)


def maybe_list(options):
    return st.one_of(st.none(), st.lists(st.sampled_from(options), max_size=3))


@settings(max_examples=30, deadline=None)
@given(st.sampled_from(DATES), st.sampled_from(DATES), maybe_list(CHANNELS), maybe_list(CATEGORIES),
       maybe_list(COUNTRIES))
def test_slice_matches_plain_filter(star_rows, start, end, channels, categories, countries):
    star, rows = star_rows
    got = slicing.slice_sales(star, start, end, channels, categories, countries).collect()
    assert sorted((r.order_id, r.sku, r.quantity) for r in got) == py_slice(
        rows, start, end, channels, categories, countries)
