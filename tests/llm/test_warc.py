import gzip
import hashlib
import zlib
from collections import Counter

from tests.llm.support import (
    query_sample_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, bag, get_data_dir
from threadmood.llm import queries, sql, warc
from threadmood.llm.kernels.warc_format import format_record
from threadmood.sources.constants import create_dataframe


def pages(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_round_trip_with_revisits_and_adversarial_pages(
    spark, tmp_path, shuffled_joins
):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    nested_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0WARC/1." * 3
    rows = [
        *(
            (page_id, f"http://example.org/{page_id}", large_html)
            for page_id in (3, 9, 5, 5, None)
        ),
        *(
            (page_id, "http://example.org/a b\r\nWARC-Type: x", small_html)
            for page_id in (10, 11)
        ),
        (12, None, None),
        (13, "", ""),
        (14, "no scheme é", nested_warc),
        (15, "http://example.org/long", generate_text(0, 500) * 9_000),
    ]
    output_dir = tmp_path / "archives"
    warc.write_warc(pages(spark, rows), str(output_dir))
    members = [
        m
        for file in output_dir.glob("*.warc.gz")
        for m in split_gzip_members(file.read_bytes())
        if m
    ]
    assert len(members) == 3 * len(rows) and max(map(len, members)) > 2**24
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )

    captures_df = warc.assemble_captures(warc.read_warc(spark, str(output_dir)))
    structure_exprs = "response.intact", "size(requests)", "size(metadata)", "part"
    assert bag(captures_df.selectExpr(*structure_exprs)) == {(True, 1, 1, 0): len(rows)}
    payload = (
        captures_df.where("metadata[0].fields['page-id'] = 14").first().response.payload
    )
    assert payload == nested_warc.encode()
    expected = Counter()
    for page_id, _, html in rows:
        data = (html or "").encode()
        type_and_ref = (
            ("revisit", 9)
            if html == large_html and page_id != 9
            else ("response", None)
        )
        expected[page_id, len(data), hashlib.sha1(data).hexdigest(), *type_and_ref] += 1
    assert bag(warc.summarize_captures(captures_df)) == expected


def test_assembly_resolves_concurrent_to_links_in_third_party_warcs(spark, tmp_path):
    def make_record(record_type: str, record_id: str, *linked_ids: str) -> bytes:
        links = (
            "\r\nWARC-Concurrent-To: ".join(
                f"<{linked_id}>" for linked_id in linked_ids
            )
            or None
        )
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Concurrent-To": links,
        }
        return format_record(headers, b"made up for the test")

    records_a = [
        make_record("warcinfo", "info"),
        make_record("request", "q1"),
        make_record("metadata", "m1", "q1"),
    ]
    records_a += [make_record("metadata", f"n{i}", "r3") for i in range(30)]
    records_b = [
        make_record("response", "r1", "q1"),
        make_record("revisit", "r2"),
        make_record("resource", "r3"),
    ]
    records_b += [
        make_record("metadata", "m2", "r2", "r1"),
        make_record("request", "lost", "gone"),
    ]
    records_b += [make_record("response", "cut")[:-10]]
    for name, records in ("a", records_a), ("b", records_b):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))

    captures_df = warc.assemble_captures(
        warc.read_warc(spark, str(tmp_path)), max_companions=10
    )
    rows = captures_df.selectExpr(
        "capture_id",
        "response.intact",
        "requests.record_id asked",
        "metadata.record_id noted",
    ).collect()
    assert sorted(row for row in rows if row.capture_id != "<r3>") == [
        ("<cut>", False, [], []),
        ("<lost>", None, ["<lost>"], []),
        ("<r1>", True, ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", True, [], []),
    ]
    split_rows = [row for row in rows if row.capture_id == "<r3>"]
    assert len(split_rows) == 3 and sum(len(row.noted) for row in split_rows) == 30
    assert sum(row.intact is not None for row in split_rows) == 1


def test_empty_table(spark, tmp_path):
    output_dir = str(tmp_path / "archives")
    warc.write_warc(pages(spark, []), output_dir)
    assert (
        warc.summarize_captures(
            warc.assemble_captures(warc.read_warc(spark, output_dir))
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark):
    result = queries.archived_pages(spark, get_data_dir("sf0.001")).toArrow()
    assert_same_rows(result, query_sample_corpus(sql.ARCHIVED_PAGES))
