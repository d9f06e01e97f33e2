"""Executive report rendering. Uses column expressions so reports for many runs can be written in one pass."""

import html
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.findings.assessment import TOP_FINDINGS
from basketwatch.findings.wording import FindingTemplate, render_finding
from basketwatch.sources.formats import HTML_REPORT, MARKDOWN_REPORT, FileFormat

# Display formats for the competitive position metrics. Minutes use rint first to round half to even.
_MONEY = "format_string('$%.2f', {})"
_MINUTES = "format_string('%.0f', rint({}))"
METRIC_FORMATS = {
    "focal_price": _MONEY,
    "competitor_price": _MONEY,
    "price_difference_pct": "format_string('%+.1f%%', {})",
    "focal_fee": _MONEY,
    "competitor_fee": _MONEY,
    "focal_minutes": _MINUTES,
    "competitor_minutes": _MINUTES,
    "focal_total": _MONEY,
    "competitor_total": _MONEY,
}

SUMMARY_ROWS = {
    "Product price": ("focal_price", "competitor_price", "price_difference_pct"),
    "Delivery fee": ("focal_fee", "competitor_fee", None),
    "Delivery time in minutes": ("focal_minutes", "competitor_minutes", None),
    "Total cost": ("focal_total", "competitor_total", None),
}


@dataclass(frozen=True)
class ReportLayout:
    """The ``format_string`` templates and escape function for one report format."""

    file_format: FileFormat
    page: str
    table: str
    row: str
    finding: str
    no_findings: str
    escape: Callable[[Column], Column]


def _escape_html(text: Column) -> Column:
    for character in "&<>":
        text = F.replace(text, F.lit(character), F.lit(html.escape(character)))
    return text


LAYOUTS = {
    "report_markdown": ReportLayout(
        file_format=MARKDOWN_REPORT,
        page=(
            "# %s and its competitors\n\n- Written: %s\n- Records: %s\n- Successful records: %s\n\n"
            "%s## Findings\n\n%s"
        ),
        table="## Position\n\n| Mean | %s | Competitors | Gap |\n| --- | ---: | ---: | ---: |\n%s\n",
        row="| %s | %s | %s | %s |\n",
        finding="### %s. %s\n\n%s\n\n- **Finding:** %s\n- **Impact:** %s\n- **Recommendation:** %s\n\n",
        no_findings="The data support no finding.\n",
        escape=lambda text: F.regexp_replace(text, r"([\\`*_|<>\[\]])", r"\\$1"),
    ),
    "report_html": ReportLayout(
        file_format=HTML_REPORT,
        page=(
            '<!DOCTYPE html>\n<html lang="en">\n<head>\n<meta charset="utf-8">\n'
            "<title>%1$s and its competitors</title>\n"
            "<style>body { font-family: sans-serif; max-width: 48rem; margin: 2rem auto; line-height: 1.5 }"
            " th, td { padding: .2rem 1rem } th { text-align: left } td { text-align: right }"
            " dt { font-weight: bold }</style>\n</head>\n<body>\n<h1>%1$s and its competitors</h1>\n"
            "<ul><li>Written: %2$s</li><li>Records: %3$s</li><li>Successful records: %4$s</li></ul>\n"
            "%5$s<h2>Findings</h2>\n%6$s</body>\n</html>"
        ),
        table=(
            "<h2>Position</h2>\n<table>\n"
            "<tr><th>Mean</th><th>%s</th><th>Competitors</th><th>Gap</th></tr>\n%s</table>\n"
        ),
        row="<tr><th>%s</th><td>%s</td><td>%s</td><td>%s</td></tr>\n",
        finding=(
            "<h3>%s. %s</h3>\n<p>%s</p>\n"
            "<dl><dt>Finding</dt><dd>%s</dd><dt>Impact</dt><dd>%s</dd><dt>Recommendation</dt><dd>%s</dd></dl>\n"
        ),
        no_findings="<p>The data support no finding.</p>\n",
        escape=_escape_html,
    ),
}


def build_report_contents(
    assessment: DataFrame, focal: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Build one row per report with its counts, position metrics and top findings formatted as text."""

    def format_finding(finding: Column, index: Column) -> Column:
        parts = render_finding(finding, focal, *FindingTemplate._fields)
        return F.struct(
            (index + 1).alias("number"),
            F.upper(F.concat_ws("/", finding["category"], finding["priority"])).alias(
                "label"
            ),
            *(part.alias(name) for part, name in zip(parts, FindingTemplate._fields)),
        )

    return assessment.select(
        *group_keys,
        F.lit(focal).alias("focal"),
        F.col("records").cast("string"),
        F.col("successes").cast("string"),
        "comparable",
        *(
            F.expr(f"nvl2({name}, {template.format(name)}, NULL) AS {name}")
            for name, template in METRIC_FORMATS.items()
        ),
        F.transform(F.slice("findings", 1, TOP_FINDINGS), format_finding).alias(
            "findings"
        ),
    )


def get_formatted_metrics(contents: DataFrame) -> DataFrame:
    """Unpivot the metrics into (``item``, ``shown``) rows, formatted exactly as in the report."""

    def build_items_sql(*names: str) -> str:
        return (
            "array("
            + ", ".join(f"struct('{name}' AS item, {name} AS shown)" for name in names)
            + ")"
        )

    return contents.selectExpr(f"""
        inline(concat({build_items_sql("records", "successes")},
                      if(comparable, {build_items_sql(*METRIC_FORMATS)}, array()),
                      transform(findings, it -> struct(concat('finding_', it.number) AS item, it.label AS shown))))
    """)


def render_reports(
    contents: DataFrame, layout: ReportLayout, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Render each report into ``text``, omitting the position table if either side has no successful records."""

    def render_cell(metric: str | None) -> Column:
        return F.coalesce(metric, F.lit("n/a")) if metric else F.lit("")

    def render_section(finding: Column) -> Column:
        parts = (
            layout.escape(finding[part])
            for part in ("title", "label", "message", "impact", "recommendation")
        )
        return F.format_string(layout.finding, finding["number"], *parts)

    focal = layout.escape(F.col("focal"))
    rows = (
        F.format_string(layout.row, F.lit(label), *map(render_cell, metrics))
        for label, metrics in SUMMARY_ROWS.items()
    )
    table = F.when(
        F.col("comparable"), F.format_string(layout.table, focal, F.concat(*rows))
    ).otherwise("")
    sections = F.array_join(F.transform("findings", render_section), "")
    findings = F.when(F.size("findings") > 0, sections).otherwise(layout.no_findings)
    generated_at = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M} UTC")
    return contents.select(
        *group_keys,
        F.format_string(
            layout.page, focal, generated_at, "records", "successes", table, findings
        ).alias("text"),
    )
