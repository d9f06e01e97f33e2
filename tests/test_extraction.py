"""Test the extraction jobs. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwatch.extraction import jobs, sql
from basketwatch.extraction.markup import elements, parse_page
from basketwatch.sources.formats import CSV, JSON
from tests import brute_force
from tests.builders import (
    FOCAL,
    OTHER_RIVAL,
    RIVAL,
    START_TIME,
    address,
    make_class_rule,
    load,
    node,
    make_observation,
    make_platform,
    make_product,
    run,
    visit,
)
from tests.compare import assert_rows_equal, run_duckdb_query, collect_sorted_rows

FIELDS = ("product", "price", "promo", "time", "fee", "service")
LOOKUP_TABLES = {
    "selector_rules": [
        make_class_rule(field, priority, f"{field}{priority}")
        for field in FIELDS
        for priority in (1, 2, 3)
    ],
    "platforms": [make_platform(FOCAL), make_platform(RIVAL, enabled=False)],
    "addresses": [address("Town-Centre")],
    "products": [make_product("burger", "Burger")],
    "scrape_runs": [run(1), run(2)],
}


def make_archived_page(page_id: int, html: str | None) -> dict:
    metadata = {
        "platform": FOCAL,
        "address_label": "Town-Centre",
        "restaurant": "Grill",
        "url": "https://shop.example",
    }
    return {"page_id": page_id, **metadata, "captured_at": START_TIME, "html": html}


def make_burger_page_nodes(visit_id: int, price: str) -> list[dict]:
    return [
        node(visit_id, 0, "Burger", "product1", last_ordinal=1),
        node(visit_id, 1, price, "price1"),
    ]


def test_each_delivery_field_has_its_own_fallback(spark, tables):
    texts = [None, "not shown", "25"]
    nodes = [
        node(1, index, text, f"time{index + 1} fee{index + 1} service{index + 1}")
        for index, text in enumerate(texts)
    ]
    nodes += [
        node(2, 0, "$9", "fee1", visible=False),
        node(2, 1, "$8", "fee1"),
        node(2, 2, "Gratis", "fee2 service1"),
    ]
    result_df = jobs.delivery_quotes(
        spark,
        tables(
            visits=[visit(1), visit(2), visit(3)], page_nodes=nodes, **LOOKUP_TABLES
        ),
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (1, 25, 3, None, 2, None, 1),
        (2, None, None, 0.0, 2, None, 1),
    ]


def test_extracts_prices_and_promotions_within_product_card(spark, tables):
    nodes = [
        node(1, 0, "$1", "price1"),
        node(1, 1, "Salad", "product1"),
        node(1, 2, "BURGER $5", "product1 price1", last_ordinal=6),
        node(1, 3, "sold out", "price1"),
        node(1, 4, "$90", "price2"),
        node(1, 5, "", "promo2"),
        node(1, 6, "2x1", "promo3"),
        node(1, 7, "elsewhere", "promo1"),
    ]
    result_df = jobs.product_quotes(
        spark, tables(visits=[visit(1)], page_nodes=nodes, **LOOKUP_TABLES)
    )
    assert collect_sorted_rows(result_df) == [(1, "burger", 2, 90.0, 2, "")]


def test_product_card_can_span_multiple_partitions(
    spark, tables, tiny_shards, many_tasks
):
    start, end = 99, 600
    nodes = [
        node(1, ordinal, f"${ordinal}", "price1")
        for ordinal in range(end)
        if ordinal != start
    ]
    nodes += [
        node(1, start, "Burger", "product1", last_ordinal=end),
        node(1, end, "2x1", "promo2"),
        node(1, end + 1, "outside", "promo1"),
    ]
    result_df = jobs.product_quotes(
        spark, tables(visits=[visit(1)], page_nodes=nodes, **LOOKUP_TABLES)
    )
    assert collect_sorted_rows(result_df) == [(1, "burger", start, 100.0, 1, "2x1")]


def test_collection_run_records_eligible_visits_with_failure_reasons(spark, tables):
    visits = [
        visit(1, restaurant_name="Grill Centro"),
        visit(2),
        visit(3),
        visit(4, exc_text="timed out", address_ok=False),
        visit(5, address_ok=None, restaurant_ok=False),
        visit(6, restaurant_ok=None),
        visit(7, platform=RIVAL),
        visit(8, address_label="Unlisted"),
        visit(9, run_id=99),
    ]
    nodes = [
        *make_burger_page_nodes(1, "$90"),
        *make_burger_page_nodes(2, "?"),
        *make_burger_page_nodes(4, "$90"),
    ]
    nodes += [node(visit_id, 2, "$15", "fee1") for visit_id in (1, 3, 4)]
    records_df = jobs.collection_run(
        spark, tables(visits=visits, page_nodes=nodes, **LOOKUP_TABLES)
    )
    columns = (
        "visit_id",
        "delivery_fee",
        "total_final_price",
        "restaurant_name",
        "error_message",
    )
    assert sorted(collect_sorted_rows(records_df, *columns)) == [
        (1, 15.0, 105.0, "Grill Centro", None),
        (2, None, None, "Grill", None),
        (3, 15.0, None, "Grill", "Product 'Burger' not found on page"),
        (4, None, None, None, "timed out"),
        (5, None, None, None, "Failed to set delivery address"),
        (6, None, None, None, "Restaurant not found"),
    ]


def test_reprocessing_a_run_overwrites_only_that_run(spark, tables, output):
    initial_dir = tables(
        visits=[visit(1), visit(2, run_id=2)],
        page_nodes=make_burger_page_nodes(1, "10") + make_burger_page_nodes(2, "20"),
        **LOOKUP_TABLES,
    )
    rerun_dir = tables(
        visits=[visit(3, run_id=2)],
        page_nodes=make_burger_page_nodes(3, "30"),
        **LOOKUP_TABLES,
    )
    for data_dir in (initial_dir, rerun_dir):
        jobs.collection_run(spark, data_dir, output_dir=output.path)
    for table in (
        output.published("observations"),
        output.published("json", JSON),
        output.published("csv", CSV),
        output.published("platform_json", JSON),
    ):
        assert collect_sorted_rows(table.read(), "run_id", "product_price") == [
            (1, 10.0),
            (2, 30.0),
        ]


@pytest.mark.parametrize(
    ("cap", "marked"), [(0, []), (2, ["b", "c"]), (9, ["a", "b", "c", "d"])]
)
def test_address_cap_selects_by_ordinal_then_label(spark, tables, cap, marked):
    addresses = [address("a", 50), address("b", 3), address("d", 7), address("c", 7)]
    grid_df = jobs.expected_grid(
        spark, tables(**LOOKUP_TABLES | {"addresses": addresses}), address_cap=cap
    )
    assert collect_sorted_rows(grid_df, "address_label", "in_default_run") == [
        (label, label in marked) for label in "abcd"
    ]


def test_parses_malformed_html_literally(spark, tables):
    html = (
        "<!DOCTYPE html><HEAD><script>if (a<b) put('<i>no</i>')</SCRIPT ><style/></head>"
        "<!-- <b>no</b> --><DIV Class=a ID='x>y' title=\"&lt;&#36;\" hidden class=b><p>one<p>two</font></div>"
        "<img src=/a/><span style='DISPLAY : None'/>1 < 2 <b>caf&eacute;&nbsp;<i>cut <a href=\"x>"
    )
    pages = [
        make_archived_page(1, html),
        make_archived_page(1, html),
        make_archived_page(2, None),
        make_archived_page(3, "no tags"),
    ]
    result_df = jobs.page_elements(spark, tables(page_archive=pages))
    assert collect_sorted_rows(result_df.drop("page_id")) == [
        (0, 2, "head", [], "", False),
        (1, 1, "script", [], "", False),
        (2, 2, "style", [], "", False),
        (
            3,
            5,
            "div",
            ["class=a", "id=x>y", "title=<$", "hidden=", "class=b"],
            "onetwo",
            False,
        ),
        (4, 5, "p", [], "onetwo", False),
        (5, 5, "p", [], "two", False),
        (6, 6, "img", ["src=/a/"], "", True),
        (7, 7, "span", ["style=DISPLAY : None"], "", False),
        (8, 9, "b", [], "café\N{NO-BREAK SPACE}cut ", True),
        (9, 9, "i", [], "cut ", True),
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "/>",
                "<a",
                "<b>",
                "</b>",
                "<script>",
                "<!--",
                "-->",
                "=",
                "'",
                '"',
                " ",
                "x",
                "&#",
            ]
        )
    )
)
def test_arbitrary_input_yields_properly_nested_elements(fragments):
    spans = [
        (element.ordinal, element.last_ordinal)
        for element in parse_page("".join(fragments))
    ]
    assert all(first <= last < len(spans) for first, last in spans)
    assert all(
        inner_last <= last
        for first, last in spans
        for _, inner_last in spans[first : last + 1]
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<a b='", "</i>", "&#" + "9" * 5000, "<a" + " " * 20]
)
def test_parser_handles_pathological_input(piece):
    assert next(parse_page("<p>" + piece * (1_000_000 // len(piece)))).tag == "p"


def test_parser_handles_deep_nesting_and_invalid_bytes(spark):
    depth = 6_000
    pages_df = spark.sql(
        f"SELECT 1 AS page_id, concat(repeat('<p>x', {depth}), string(X'FF')) AS html"
    )
    result_df = elements(pages_df).selectExpr("ordinal", "last_ordinal", "length(text)")
    assert collect_sorted_rows(result_df) == [
        (ordinal, depth - 1, depth - ordinal + 1) for ordinal in range(depth)
    ]


@pytest.fixture(scope="module")
def archive(data_dir):
    """Return a (page, elements) pair per archived page, parsed with the standard library's HTML parser."""
    pages = brute_force.distinct(load(data_dir, "page_archive"), "page_id")
    return [(page, brute_force.PageParser(page["html"]).elements) for page in pages]


def test_page_elements_match_stdlib_parser(spark, data_dir, archive):
    expected = [
        (
            page["page_id"],
            element["ordinal"],
            element["last_ordinal"],
            element["tag"],
            ["=".join(attr.values()) for attr in element["attrs"]],
            element["text"],
            element["visible"],
        )
        for page, elements in archive
        for element in elements
    ]
    assert_rows_equal(
        collect_sorted_rows(jobs.page_elements(spark, data_dir)), expected
    )


def test_archive_replay_matches_snapshot_extraction(
    spark, data_dir, archive, tables, output
):
    snapshot_dir = tables(
        visits=[
            visit(page["page_id"], run_id=page["page_id"], platform=page["platform"])
            for page, _ in archive
        ],
        scrape_runs=[
            run(0, restaurant=page["restaurant"]) | {"run_id": page["page_id"]}
            for page, _ in archive
        ],
        page_nodes=[
            {"visit_id": page["page_id"], **element}
            for page, elements in archive
            for element in elements
        ],
        platforms=[
            make_platform(name) for name in {page["platform"] for page, _ in archive}
        ],
        addresses=LOOKUP_TABLES["addresses"],
        **{name: load(data_dir, name) for name in ("products", "selector_rules")},
    )
    query = f"SELECT *, visit_id AS page_id, error_message IS NULL AS found FROM ({sql.COLLECTION_RUN})"
    replayed_df = jobs.archive_replay(spark, data_dir, output_dir=output.path).drop(
        "address_label", "captured_at"
    )
    assert_rows_equal(
        collect_sorted_rows(replayed_df),
        collect_sorted_rows(
            run_duckdb_query(query, snapshot_dir), *replayed_df.columns
        ),
    )
    empty_page_ids = sorted(
        (page["page_id"],) for page, elements in archive if not elements
    )
    assert (
        empty_page_ids
        and collect_sorted_rows(
            output.published("pages_without_elements").read(), "page_id"
        )
        == empty_page_ids
    )


def test_menu_matching_groups_name_variants_and_separates_distinct_dishes(
    spark, tables
):
    menus = {
        FOCAL: [
            "Aros a la Leña",
            "Flan con Queso",
            "Flan sin Queso",
            "Alitas 8 pzas",
            "Taco de Pollo",
            "Taco de Rollo",
            "★",
        ],
        RIVAL: [
            "AROS (A LA LENA)",
            "Queso, Flan",
            "Alitas 8pz",
            "Alitas 6pz",
            "Taco de Pollo",
            "Ensalada Verde",
        ],
        OTHER_RIVAL: [
            "Aros Leña 1 pza",
            "Aros a la Leña",
            "Flan con Quesso",
            "Alitas 9pz",
            "Ensalada Verde",
        ],
    }
    visits = [
        visit(visit_id, platform=platform) for visit_id, platform in enumerate(menus)
    ] + [visit(9, run_id=2)]
    nodes = [
        node(visit_id, *entry, tag="h3")
        for visit_id, menu in enumerate(menus.values())
        for entry in enumerate(menu)
    ]
    nodes += [
        node(9, 0, "Aros Leña", tag="h3"),
        node(9, 1, None, tag="h3"),
        node(9, 2, "Hidden", tag="h3", visible=False),
    ]
    runs = [run(1), run(2, restaurant="Elsewhere")]

    matched_df = jobs.menu_entry_matching(
        spark, tables(visits=visits * 2, page_nodes=nodes * 2, scrape_runs=runs)
    )
    dishes = brute_force.group_rows(
        matched_df.toArrow().to_pylist(), "restaurant", "dish"
    )
    assert sorted(
        sorted(row["entry"] for row in rows)
        for rows in dishes.values()
        if len(rows) > 1
    ) == [
        ["alitas 8 pzas", "alitas 8pz"],
        ["aros (a la lena)", "aros a la leña", "aros leña 1 pza"],
        ["flan con queso", "flan con quesso", "queso, flan"],
    ]
    assert len(dishes) == 11
    assert {
        (row["dish_wordings"], row["dish_platforms"])
        for row in dishes["Grill", "aros a la leña"]
    } == {(3, 3)}


def test_url_query_parameters_are_not_decoded_as_html_entities():
    (link,) = parse_page(
        '<a href="/s?a=1&region=mx&copy=2&amp;b=&lt &#36=&notit;&copy">&copy=2'
    )
    assert (
        link.attrs == [("href", "/s?a=1&region=mx&copy=2&b=< $=&notit;©")]
        and link.text == "©=2"
    )


def test_extracts_dish_price_from_innermost_card(spark, tables, tiny_shards):
    def make_menu_nodes(visit_id: int, *dishes: tuple[str, str]) -> list[dict]:
        nodes = [
            node(visit_id, 0, "Lone heading", tag="h3"),
            node(visit_id, 1, "", last_ordinal=70_000),
        ]
        for card_start, (name, price) in zip(range(15, 999, 16), dishes):
            card = node(visit_id, card_start, "", last_ordinal=card_start + 2)
            nodes += [
                card,
                node(visit_id, card_start + 1, name, tag="h3"),
                node(visit_id, card_start + 2, price, "amount"),
            ]
        return nodes

    nodes = make_menu_nodes(
        1,
        ("Taco con Queso", "$10"),
        ("Taco (con queso)", "$14"),
        ("TACO con queso", "$0"),
        ("Sopa", "ask"),
    )
    nodes += make_menu_nodes(2, ("Taco queso 1 pza", "$8"), ("Sopa", "$30"))
    rules = [
        make_class_rule("price", 1, "amount", platform) for platform in (FOCAL, RIVAL)
    ]
    visits = [visit(1), visit(2, platform=RIVAL)]
    data_dir = tables(
        **LOOKUP_TABLES | {"selector_rules": rules}, visits=visits, page_nodes=nodes * 2
    )
    assert sorted(
        collect_sorted_rows(
            jobs.full_menu_comparison(spark, data_dir).drop("restaurant")
        )
    ) == [
        ("lone heading", FOCAL, 1, 0, None, None, None),
        ("lone heading", RIVAL, 1, 0, None, None, None),
        ("sopa", FOCAL, 1, 0, None, None, None),
        ("sopa", RIVAL, 1, 1, 30, None, None),
        ("taco (con queso)", FOCAL, 3, 2, 12, 12, 0),
        ("taco (con queso)", RIVAL, 1, 1, 8, 12, 50),
    ]


def test_audit_classifies_each_extraction_attempt_once(spark, tables):
    rules = [
        make_class_rule(field, 1, field)
        for field in ("product", "price", "promo", "time", "fee")
    ]
    elements_and_roles = [
        ("ask", "price", "other"),
        ("$9", "amount", "price"),
        ("2x1", "renamed", "promo"),
        ("4.5 stars", "time", "other"),
        ("unreadable", "fee", None),
        ("$3", "renamed", "service"),
    ]
    nodes, labels = [], []
    for visit_id, card_end in {1: 3, 2: 2, 3: 3}.items():
        nodes.append(node(visit_id, 0, "Burger", "product", last_ordinal=card_end))
        for ordinal, (text, css_class, role) in enumerate(elements_and_roles, 1):
            nodes.append(
                node(
                    visit_id,
                    ordinal,
                    text,
                    css_class,
                    visible=(visit_id, role) != (2, "service"),
                )
            )
            labels += [
                {"visit_id": visit_id, "ordinal": ordinal, "node_role": role}
            ] * bool(role and visit_id < 3)
    lookup_tables = LOOKUP_TABLES | {
        "selector_rules": [*rules, make_class_rule("price", 2, "amount")]
    }
    data_dir = tables(
        **lookup_tables,
        visits=[*map(visit, (1, 1, 2, 3))],
        page_nodes=nodes * 2,
        node_labels=labels,
    )
    assert collect_sorted_rows(
        jobs.extraction_audit(spark, data_dir).drop("platform")
    ) == [
        ("fee", 1, "unlabelled", 2, 100, 1),
        ("price", 2, "right", 2, 100, 1),
        ("promo", 0, "absent", 1, 50, 2),
        ("promo", 0, "missed", 1, 50, 1),
        ("service", 0, "absent", 1, 50, 2),
        ("service", 0, "missed", 1, 50, 1),
        ("time", 1, "wrong", 2, 100, 1),
    ]


def test_resume_worklist_contains_only_unattempted_addresses(spark, tables):
    ordinals = {"seen": 0, "stored": 1, "z": 2, "b": 5, "a": 5}
    panel_addresses = [
        address(label, ordinal, panel=0) for label, ordinal in ordinals.items()
    ]
    data_dir = tables(
        scrape_runs=[run(1), run(2, finished_at=START_TIME)],
        addresses=[*panel_addresses, address("control"), address("elsewhere", panel=1)],
        platforms=[make_platform(FOCAL), make_platform(RIVAL, enabled=False)],
        visits=[
            visit(1, address_label="seen", address_ok=False),
            visit(2, run_id=2, address_label="a"),
        ],
        observations=[make_observation(address_label="stored", scrape_success=False)],
    )
    assert collect_sorted_rows(
        jobs.resume_worklist(spark, data_dir), "position", "address_label"
    ) == [(1, "z"), (2, "a"), (3, "b")]


def test_candidates_are_visible_on_two_platforms_and_not_in_basket(spark, tables):
    menus = {
        1: ["Té  Frío", "té frío", "BURGER", "Sopa", " "],
        2: ["TÉ FRÍO ", "Burger", " "],
    }
    menus |= {3: ["Sopa"], 4: [None]}
    nodes = [
        node(visit_id, ordinal, text, tag="h3")
        for visit_id, texts in menus.items()
        for ordinal, text in enumerate(texts)
    ]
    nodes.append(node(2, 9, "Sopa", tag="h3", visible=None))
    visits = [
        visit(visit_id, platform=RIVAL if visit_id == 2 else FOCAL)
        for visit_id in range(1, 6)
    ]
    result_df = jobs.basket_candidates(
        spark, tables(**LOOKUP_TABLES, visits=visits * 2, page_nodes=nodes)
    )
    assert collect_sorted_rows(result_df) == [("Grill", "té frío", 2, 1, 2, 50)]
