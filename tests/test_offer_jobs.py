"""Tests for the scraped offer jobs. All offers and malformed lines are synthetic."""

from decimal import Decimal

import numpy as np
import pytest

from gleanery.functions.products import normalize_article_code, parse_tyre_dimensions
from gleanery.plans.offers.catalog import merge_crawls
from gleanery.plans.offers.cleaning import (
    run_offer_clean,
    run_offer_load,
    run_offer_names,
    run_offer_normalise,
)
from gleanery.plans.offers.identity import assign_identity_groups
from gleanery.plans.offers.matching import offer_feed_matching
from gleanery.plans.offers.prices import offer_price_model, detect_price_changes
from gleanery.sources.feeds import load_feeds
from gleanery.sources.offers import parse_offers, parse_new_tyre_offers
from gleanery.sources.tables import load_table
from tests.support import (
    assert_rows,
    fail_before_publish,
    create_dataframe,
    offer,
    collect_rows,
    second,
    write_lines,
    write_tables,
)

TRUNCATED_JSON = '{"id": "MPN: a'


def offer_lines(spark, timestamped_lines, first_id: int = 0):
    rows = [
        (line_id, "shop_a", second(time), line)
        for line_id, (time, line) in enumerate(timestamped_lines, first_id)
    ]
    return create_dataframe(spark, rows, "offer_lines")


def test_load_strips_prefix_only_when_followed_by_no_break_space(
    spark, tmp_path, target
):
    lines = [
        offer(product="PNEUMATICO\N{NO-BREAK SPACE}Grip", ean=""),
        offer(product="PNEUMATICO Grip"),
        TRUNCATED_JSON,
    ]
    write_lines(tmp_path / "offers.json", lines)
    loaded_df = run_offer_load(spark, str(tmp_path / "offers.json"), target)
    assert_rows(
        loaded_df.select("id", "ean", "product"),
        [("MPN: a1", "", "Grip"), ("MPN: a1", None, "PNEUMATICO Grip")],
    )
    assert_rows(
        spark.read.parquet(f"{target}/quarantine/offers").select("line", "reason"),
        [(TRUNCATED_JSON, "malformed")],
    )


def test_normalise_extracts_features_from_labelled_fields(spark, tmp_path, target):
    labelled_offer = offer(
        brand="good_grip",
        price="1.234,50 €",
        stagione="estivi",
        **{"Pneumatici Runflat:": "sì"},
    )
    dropped_offers = [
        offer(description="Rinnovati"),
        offer(description=None),
        offer(size=""),
        offer(id=None),
    ]
    write_lines(
        tmp_path / "offers.json", [labelled_offer, offer(id="mpn: "), *dropped_offers]
    )
    offers_df = run_offer_normalise(
        spark, str(tmp_path / "offers.json"), target, "shop_a"
    )
    expected = [
        ("A1", "GOOD GRIP", "1.234.50", "ESTIVI", "SÌ", "EUR"),
        ("", "ACME", "80.00", None, None, "EUR"),
    ]
    assert_rows(
        offers_df.select("id", "brand", "price", "season", "runflat", "currency"),
        expected,
    )


def test_normalise_extracts_features_from_size_field(spark, tmp_path, target):
    sizes = [
        "205/55 R16 rf xl bordino di protezione FSL chiodato",
        "205/55 R16XL chiodabile",
        "205/55 R16 RINNOVATI",
    ]
    write_lines(
        tmp_path / "offers.json", [offer(size=size, description=None) for size in sizes]
    )
    offers_df = run_offer_normalise(
        spark, str(tmp_path / "offers.json"), target, "shop_b"
    )
    expected = [
        ("BORDINO DI PROTEZIONE", "RF", "CHIODATO", ""),
        ("", "", "", "CHIODABILE"),
    ]
    assert_rows(offers_df.select("mfs", "xl", "studded", "studdable"), expected)
    with pytest.raises(ValueError, match="unknown shop"):
        run_offer_normalise(spark, str(tmp_path / "offers.json"), target, "shop_c")


def test_cleaning_keeps_undeclared_fields_and_strips_marketing_text(
    spark, tmp_path, target
):
    line = offer(
        product="Pneumatico Grip (MFS) con bordo",
        stagione="estivi",
        consegna="3 gg",
        Note="ß",
        gone=None,
    )
    write_lines(tmp_path / "offers.json", [line, TRUNCATED_JSON])
    source_path = str(tmp_path / "offers.json")
    assert_rows(
        run_offer_names(spark, source_path).select("clean_name"),
        [("Pneumatico Grip con bordo",)],
    )
    extras = "Note=SS;consegna=3 GG"
    assert_rows(
        run_offer_normalise(spark, source_path, target, "shop_a").select("extras"),
        [(extras,)],
    )

    run_offer_clean(spark, source_path, source_path, target)
    cleaned_df = spark.read.parquet(f"{target}/clean_offers").select(
        "shop", "clean_name", "season", "xl", "extras"
    )
    assert_rows(
        cleaned_df,
        [
            ("shop_a", "GRIP", "ESTIVI", None, extras),
            ("shop_b", "GRIP", None, "", f"{extras};stagione=ESTIVI"),
        ],
    )
    assert spark.read.parquet(f"{target}/quarantine/clean_offers").count() == 2


def test_matching_allows_one_missing_attribute_but_rejects_ambiguous_matches(
    spark, tmp_path
):
    feed_records = [
        "Acme;Grip 2 205/55R16 91V",
        "Acme;Grip 2 205/55 r16 94W",
        "Other;Grip 2 205/55R16 91V",
        ";Ice 195/65 R15 91T",
    ]
    cases = [
        ("Pneumatico ACME Grip 2 (MFS)", "205/55 ZR16 94w XL", 1),
        ("Acme Grip 2", "205/55 R16 91V", 0),
        ("Acme Ice DOPPIE INDICAZIONI 90H", "195/65 R15 91T", 3),
        ("Acme Grip 2", "205/55 R16", None),
        ("Acme Grip 2", "215/55 R16 91V", None),
        (None, "unknown", None),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_files=[("cars", ";", "Hersteller;Bezeichnung")],
        feed_lines=[
            (line_id, "cars", line) for line_id, line in enumerate(feed_records)
        ],
        offer_lines=[
            (i, "any", second(0), offer(product=name, size=size))
            for i, (name, size, _) in enumerate(cases)
        ],
    )
    assert_rows(
        offer_feed_matching(spark, data_dir),
        [(i, "any", case[2]) for i, case in enumerate(cases)],
    )


def test_matching_precision_and_recall_against_held_out_codes(spark, medium_dir):
    def collect_codes_by_line(df, mpn_column: str) -> dict[int, set]:
        codes_df = df.select(
            "line_id",
            normalize_article_code(df[mpn_column], "MPN"),
            normalize_article_code(df["ean"], "EAN"),
        )
        return {
            line_id: {pair for pair in enumerate(codes) if pair[1]}
            for line_id, *codes in codes_df.collect()
        }

    offer_codes = collect_codes_by_line(
        parse_offers(load_table(spark, medium_dir, "offer_lines")), "id"
    )
    feed_codes = collect_codes_by_line(
        load_feeds(spark, medium_dir).records(), "article_no"
    )
    all_feed_codes = set().union(*feed_codes.values())
    matches = {
        row.line_id: row.record_id
        for row in offer_feed_matching(spark, medium_dir).collect()
    }
    is_correct = [
        bool(offer_codes[line_id] & feed_codes[record_id])
        for line_id, record_id in matches.items()
        if record_id is not None
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert sum(is_correct) >= 0.9 * sum(
        bool(offer_codes[line_id] & all_feed_codes) for line_id in matches
    )


def test_catalog_merge_handles_late_replayed_and_interrupted_batches(spark, target):
    newer_df = offer_lines(
        spark,
        [
            (20, offer(price="70 €")),
            (20, offer(price="71 €")),
            (10, offer()),
            (10, TRUNCATED_JSON),
        ],
    )
    older_df = offer_lines(
        spark, [(0, offer(ean="1")), (10, offer()), (0, offer(id="b2"))], first_id=10
    )
    merge_crawls(newer_df, target)
    with fail_before_publish("catalog"), pytest.raises(OSError, match="stopped"):
        merge_crawls(older_df, target)
    expected = [
        ("shop_a", "A1", None, "ACME", Decimal("71.00"), second(0), second(20), 3),
        ("shop_a", "B2", None, "ACME", Decimal("80.00"), second(0), second(0), 1),
    ]
    for lines_df in (older_df, newer_df):
        assert_rows(merge_crawls(lines_df, target).read().drop("line_id"), expected)
    assert spark.read.parquet(f"{target}/quarantine/catalog").count() == 1


def test_detects_price_changes_across_days(spark):
    prices = [
        (0, "80"),
        (1, "80"),
        (2, "90"),
        (2, "75"),
        (3, "0"),
        (4, "n/a"),
        (9, "80"),
    ]
    lines_df = offer_lines(
        spark, [(days * 86_400, offer(price=price)) for days, price in prices]
    )
    changes = sorted(
        collect_rows(
            detect_price_changes(parse_new_tyre_offers(lines_df)).drop("shop", "sku")
        )
    )
    assert changes == [(second(2 * 86_400), 80, 75), (second(9 * 86_400), 75, 80)]


def test_identity_groups_are_transitive_and_ignore_empty_codes(spark):
    codes = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("c", "EAN: 2"),
        ("MPN: ", ""),
        ("MPN: ", None),
        ("1", ""),
    ]
    lines = [(0, offer(id=sku, ean=ean)) for sku, ean in codes] + [
        (0, offer(id="a", brand="Other"))
    ]
    expected = [(line_id, 0, 4) for line_id in range(4)] + [
        (line_id, line_id, 1) for line_id in range(4, 8)
    ]
    assert_rows(
        assign_identity_groups(parse_new_tyre_offers(offer_lines(spark, lines))),
        expected,
    )


def test_price_model_matches_dense_ridge_fit_on_sample_data(spark, small_dir):
    offers_df = parse_new_tyre_offers(load_table(spark, small_dir, "offer_lines"))
    rows = (
        offers_df.withColumns(parse_tyre_dimensions(offers_df["size"]))
        .filter("rim IS NOT NULL AND price > 0")
        .collect()
    )
    brands = sorted({row.brand for row in rows})
    design_matrix = np.array(
        [
            [
                1,
                row.width,
                row.aspect,
                row.rim,
                *(row.brand == brand for brand in brands),
            ]
            for row in rows
        ]
    )
    responses = [np.log(float(row.price)) for row in rows] + [0] * len(brands)
    fitted = np.exp(
        design_matrix
        @ np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(4 + len(brands))[4:]]), responses
        )[0]
    )
    expected = [
        (row.line_id, row.price, price, float(row.price) / price)
        for row, price in zip(rows, fitted.tolist())
    ]
    assert_rows(offer_price_model(spark, small_dir), expected)
