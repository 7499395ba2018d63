"""All payment messages in these tests are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json
import re
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom
from xml.etree import ElementTree
from xml.parsers.expat import ExpatError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.operators.rows import create_literal_df
from ledgersift.plans.messages import fields, manifest, requests
from ledgersift.sources.tables import SourceTables
from tests.support import code, collect_as_dict, get_executed_plan, rows

MESSAGE_FILES = {
    "XA_20240101_A_B_1.txt": ' \t{4:\r\n:59:Zoë "Z" \\ Co\r\n-}\r\n',
    "XA_20240101_C_2.txt": "a < b &\r\nc ]]> d",
    "XB_20240101_a_b_3.txt": "same reference in another case",
    "XA_20240101_D_4.txt": "",
    "XA_20240101_E_5.txt": " \t\r\n",
    "XA_20240102_e_6.txt": "the empty file came first",
    "XA_20240101_F_7.txt": "start of header \x01 in the text",
    "XZ_20240101_G_8.txt": "a bank without a route",
    "XA__H_9.txt": "no date",
    "XA_copy.txt": "too few pieces",
}


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    messages_dir = tmp_path_factory.mktemp("messages")
    for name, body in MESSAGE_FILES.items():
        (messages_dir / name).write_bytes(body.encode())
    return manifest.scan_messages(spark, messages_dir, "X")


def test_scan_assigns_status_to_every_file(files):
    statuses = "OK OK DUPLICATE EMPTY EMPTY DUPLICATE OK OK BAD_NAME BAD_NAME".split()
    assert collect_as_dict(files, "file_name", "status") == dict(
        zip(MESSAGE_FILES, statuses, strict=True)
    )
    assert collect_as_dict(files, "file_name", "body_chars") == {
        n: len(b) for n, b in MESSAGE_FILES.items()
    }
    subset_df = files.filter("file_name IN ('XA_20240101_A_B_1.txt', 'XA__H_9.txt')")
    assert rows(subset_df, *manifest.NAME_PARTS) == [
        (None,) * 4,
        ("XA", "20240101", "A_B", "1"),
    ]


def test_reading_bodies_without_status_eliminates_join(files):
    assert "Join" in get_executed_plan(files)
    assert "Join" not in get_executed_plan(files.filter("body <> ''").drop("status"))


def test_json_requests_are_routed_batched_and_lossless(files, make_tables, warehouse):
    codes = make_tables(code_lookup=[code("ROUTE", "XA", "0110")]).codes
    requests.publish_requests(
        requests.route_files(files, codes), requests.JsonRequests(), warehouse, 2
    )

    columns = ["seq_no", "batch_no", "file_name", "payload"]
    published = rows(warehouse.read(requests.REQUESTS), *columns)
    assert [row[:2] for row in published] == [(1, 1), (2, 1), (3, 2)]
    assert all(
        json.loads(payload)["RawMessage"] == MESSAGE_FILES[name]
        for *_, name, payload in published
    )
    assert json.loads(published[1][3]) == {
        "SourceId": "MX",
        "Channel": "MX",
        "ReferenceNo": "C0",
        "BankNo": "XA",
        "BranchNo": "0110",
        "MessageTypeCode": "pacs.008.001.08",
        "RawMessage": "a < b &\r\nc ]]> d",
    }
    (output_dir,) = Path(warehouse.folder(requests.REQUESTS)).iterdir()
    contents = (
        file.read_text(encoding="utf-8").splitlines()
        for file in output_dir.glob("*.json")
    )
    seq_nos_per_file = sorted(
        [json.loads(line)["seq_no"] for line in lines] for lines in contents if lines
    )
    assert seq_nos_per_file in ([[1, 2, 3]], [[1, 2], [3]])
    reject_reasons = collect_as_dict(
        warehouse.read(requests.SET_ASIDE), "file_name", "reason"
    )
    assert (len(reject_reasons), reject_reasons["XZ_20240101_G_8.txt"]) == (
        7,
        "UNROUTED",
    )


def test_soap_requests_are_well_formed(files, warehouse):
    requests.publish_requests(files, requests.SoapRequests(channel="R&D"), warehouse)
    published = rows(warehouse.read(requests.REQUESTS), "seq_no", "as_cdata", "payload")
    assert [as_cdata for _, as_cdata, _ in published] == [True, False, True, True]

    def parse_params(payload):
        params = ElementTree.fromstring(payload).find(
            "{*}Body/{*}SubmitRequest/{*}Params"
        )
        return [(field.tag.partition("}")[2], field.text) for field in params]

    assert parse_params(published[1][2]) == [
        ("ActionCode", "SCAN"),
        ("BankNo", "XA"),
        ("BranchNo", "0001"),
        ("Channel", "R&D"),
        ("Message", "a < b &\r\nc ]]> d-}"),
        ("MessageTypeCode", "MT"),
        ("ReferenceNumber", "C003"),
        ("SourceID", "REPLAY"),
    ]
    assert '<![CDATA[{4:\r\n:59:Zoë "Z" \\ Co\r\n-}]]>' in published[0][2]
    assert (
        dict(parse_params(published[2][2]))["Message"]
        == "start of header   in the text-}"
    )


def test_parses_fields_from_mt103_and_pacs008(make_tables):
    xml_body = """<?xml version="1.0"?><!-- made up --><p:Document xmlns:p="urn:x"><p:Group>
        <p:CdtTrfTxInf><p:PmtId><p:EndToEndId>07</p:EndToEndId></p:PmtId>
          <p:IntrBkSttlmAmt Ccy="EUR">1.005</p:IntrBkSttlmAmt><p:Dbtr/>
          <p:CdtrAgt><p:FinInstnId><p:Nm><![CDATA[<Bank>]]></p:Nm></p:FinInstnId></p:CdtrAgt>
          <p:Cdtr><p:Nm> A &amp;\t&#233; </p:Nm><p:Nm>second</p:Nm></p:Cdtr></p:CdtTrfTxInf>
        <p:CdtTrfTxInf><p:Dbtr><p:Nm>later</p:Nm></p:Dbtr></p:CdtTrfTxInf>
        </p:Group></p:Document>\n"""
    mt103_body = "{4:\r\n:20:R1\r\n:32A:260604MXN12,\r\n:50K:Two\r\n Lines :59:\r\n:20:R2\r\n:70:\r\n-}x"
    null_fields = (None,) * 7
    cases = [
        (
            "pacs.008",
            xml_body,
            (True, "07", "EUR", Decimal("1.01"), None, "<Bank>", "A & é", None),
        ),
        ("pacs.008", "<Document/>", (True, *null_fields)),
        (
            "MT103",
            mt103_body,
            (True, "R1", "MXN", 12, "Two Lines :59:", None, None, None),
        ),
        (
            "MT103",
            ":32A:260604USD1.5\n:70:Open",
            (True, None, "USD", *[None] * 4, "Open"),
        ),
        ("MT103", "no :20:field", (False, *null_fields)),
        (None, mt103_body, (False, *null_fields)),
    ]
    malformed_bodies = [
        xml_body[:-9],
        xml_body + "x",
        xml_body.replace("&amp;", "&"),
        "<a><b></a>",
        "",
    ]
    cases += [("pacs.008", body, (False, *null_fields)) for body in malformed_bodies]
    records = [
        {"message_key": key, "message_type": message_type, "body": body}
        for key, (message_type, body, _) in enumerate([*cases, ("MT103", None, None)])
    ]
    parsed_df = fields.parse_message_fields(
        make_tables(payment_message=records)["payment_message"]
    )
    assert [row[2:] for row in rows(parsed_df)] == [expected for *_, expected in cases]


def parse_debtors(spark, bodies: list[str]) -> list[tuple]:
    records = [(key, "pacs.008", body) for key, body in enumerate(bodies)]
    messages_df = create_literal_df(
        spark, records, "message_key long, message_type string, body string"
    )
    parsed_rows = rows(
        fields.parse_message_fields(messages_df), "message_key", "readable", "debtor"
    )
    return [row[1:] for row in parsed_rows]


def make_transfer_xml(debtor_name: str) -> str:
    return f"<CdtTrfTxInf><Dbtr><Nm>{debtor_name}</Nm></Dbtr></CdtTrfTxInf>"


def test_debtor_parsing_handles_adversarial_xml(spark, tmp_path):
    decoy = make_transfer_xml("Decoy")
    real = make_transfer_xml("Real")
    entity = make_transfer_xml("&e9;")
    (tmp_path / "private").write_text("not to be read")
    billion_laughs = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9))
    cases = {
        f"<D><!-- {decoy} -->{real}</D>": (True, "Real"),
        f"<D><![CDATA[{decoy}]]>{real}</D>": (True, "Real"),
        f"<D><?note {decoy}?>{real}</D>": (True, "Real"),
        make_transfer_xml("Iv<!-- x -->an <b>Soko</b>lov"): (True, "Ivan Sokolov"),
        f"<D>{real}</D><D></D>": (False, None),
        f"<!DOCTYPE D><D>{real}</D>": (True, "Real"),
        f'\ufeff<?xml version="1.0" encoding="ISO-8859-1"?>{make_transfer_xml("Zoë")}': (
            True,
            "Zoë",
        ),
        f'<!DOCTYPE D [<!ENTITY e9 "Named">]><D>{entity}</D>': (True, "Named"),
        f'<!DOCTYPE D [<!ENTITY e9 SYSTEM "{tmp_path}/private">]><D>{entity}</D>': (
            False,
            None,
        ),
        f'<!DOCTYPE D [<!ENTITY e0 "ha">{billion_laughs}]><D>{entity}</D>': (
            False,
            None,
        ),
        "<a>" * 50_000 + real + "</a>" * 50_000: (True, "Real"),
    }
    assert parse_debtors(spark, list(cases)) == list(cases.values())


def debtor_by_dom(body: str) -> tuple:
    def find_children(nodes, name):
        return [
            child
            for node in nodes
            for child in node.childNodes
            if child.localName == name
        ]

    def get_text(node) -> str:
        is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        return node.data if is_text else "".join(map(get_text, node.childNodes))

    try:
        transfers = minidom.parseString(body).getElementsByTagNameNS("*", "CdtTrfTxInf")
    except ExpatError:
        return False, None
    name_nodes = find_children(find_children(transfers[:1], "Dbtr"), "Nm")
    return True, " ".join("".join(map(get_text, name_nodes[:1])).split()) or None


@settings(max_examples=4, deadline=None)
@given(rng=st.randoms(use_true_random=True))
def test_debtor_parsing_matches_dom_parser_on_fuzzed_xml(spark, rng):
    decoy = make_transfer_xml("Decoy")
    noise = [
        decoy,
        f"<!--{decoy}-->",
        f"<![CDATA[{decoy}]]>",
        "<?p i?>",
        "&#233;",
        "&lt;",
        "\r\n",
    ]
    noise += ["<Nm/>", "<p:Dbtr/>", "<x a='>'/>", "<q:x/>"]
    noise += ["&", "<b>", "</Nm>", "]]>", "<!-- -- -->"]

    def generate_body() -> str:
        tags = [
            rng.choice(["", "p:"]) + name for name in ("D", "CdtTrfTxInf", "Dbtr", "Nm")
        ]
        opening_tags = [f"<{tag} xmlns:p='urn:p'>" for tag in tags]
        parts = [
            *opening_tags,
            "Iv",
            "an ",
            "Sokolov",
            *(f"</{tag}>" for tag in reversed(tags)),
        ]
        for _ in range(rng.randrange(4)):
            parts.insert(rng.randint(0, len(parts)), rng.choice(noise))
        return "".join(parts)

    bodies = [generate_body() for _ in range(300)]
    assert parse_debtors(spark, bodies) == list(map(debtor_by_dom, bodies))


def reference_parse(message_type: str, body: str) -> list | None:
    """Parse the reference, currency, amount and four text fields using the standard library."""
    if message_type == "MT103":
        _, *tokens = re.split(r"(?m)^:(\d\d[A-Z]?):", body.partition("\n-}")[0])
        values_by_tag = dict(zip(tokens[-2::-2], tokens[::-2]))
        settlement = values_by_tag.get("32A", "")
        currency_and_amount = [settlement[6:9], settlement[9:].replace(",", ".")]
        text_values = [values_by_tag.get(tag) for tag, _ in fields.TEXT_FIELDS.values()]
        return (
            [text_values[0], *currency_and_amount, *text_values[1:]]
            if values_by_tag
            else None
        )
    try:
        transfer = ElementTree.fromstring(body).find(".//{*}CdtTrfTxInf")
    except ElementTree.ParseError:
        return None
    paths = (
        "{*}" + path.replace("/", "/{*}") for _, path in fields.TEXT_FIELDS.values()
    )
    text_values = list(map(transfer.findtext, paths))
    settlement = transfer.find("{*}IntrBkSttlmAmt")
    return [text_values[0], settlement.get("Ccy"), settlement.text, *text_values[1:]]


def test_parsed_sample_messages_match_reference_parser(spark, data_root):
    messages_df = SourceTables(spark, data_root / "sf0.1")["payment_message"].dropna(
        subset="body"
    )
    expected = []
    for key, message_type, body in rows(
        messages_df, "message_key", "message_type", "body"
    ):
        parsed = reference_parse(message_type, body)
        values = [
            " ".join((value or "").split()) or None for value in parsed or [None] * 7
        ]
        values[2] = values[2] and Decimal(values[2])
        expected.append((key, message_type, parsed is not None, *values))
    assert rows(fields.parse_message_fields(messages_df)) == expected
