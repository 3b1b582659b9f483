"""Small synthetic tables made up mostly of edge cases and deliberately malformed records."""

from datetime import date, timedelta
from pathlib import Path
from random import Random

from patentloom import schemas
from tests.support import write_parquet

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

# The last two IDs in each list sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "x",
    "X",
    "x ",
    "a,b",
    "o'k",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
PATENT_IDS = [*map(str, range(95, 215)), *EDGE_CASE_IDS]
INVENTOR_IDS = [*[f"i{number}" for number in range(60)], "unknown_inv", *EDGE_CASE_IDS]
COMPANY_IDS = [*[f"c{number}" for number in range(20)], "unknown_comp", *EDGE_CASE_IDS]

COUNTRIES = ["US", "US", "US", "CN", "CN", "JP", "DE", "us", "NA", "ALL", "Unknown", ""]
RAW_COUNTRIES = ["us", " usa ", "U.S.", "United States", "de", "NA", " ", NO_BREAK, ""]
SECTIONS = ["G", "G", "H", "Y", "A", "g", "Z", "", None]
NAMES = [
    "Ann",
    " Bo ",
    'say ""hi""',
    "Ünal",
    "李",
    "back\\",
    "NULL",
    "N/A",
    WIDE_SPACE,
    "",
]
COMPANY_NAMES = [
    "Acme Inc.",
    "ACME INC.",
    "Acme, Inc.x Ltd._",
    "LLC",
    "Incline éInc",
    "National Institute",
    "INTERNATIONAL  Corporation",
    'The "Best", College',
    "",
]
BAD_DATES = [
    "2010-02-30",
    "2010-1-05",
    "10/29/2013",
    "0000-00-00",
    "1015-06-09",
    " 2010-01-05",
    "",
]
WORDS = "battery BATTERY batteries the of rotor wafer größe слой x 42 a_b co-op".split()

BIBLIOGRAPHY_TEMPLATE = """<us-bibliographic-data-grant>
<publication-reference><document-id><country>US</country><doc-number>{number}</doc-number>
<kind>B2</kind><date>{day}</date></document-id></publication-reference>{parts}
</us-bibliographic-data-grant>"""
GRANT_PARTS = [
    "<invention-title> Caf&#xe9; &amp; <b>bold</b> tail</invention-title>",
    "<invention-title/>",
    '<invention-title>Two\nlines, "quoted"</invention-title>',
    "<application-reference><document-id><date>20090102</date></document-id>"
    "</application-reference>",
    "<application-reference/>",
    '<us-parties role="applicant"><us-party><name><name>A</name></name></us-party>'
    "<us-party><name/></us-party><us-party><name><name>A</name></name></us-party></us-parties>",
    '<us-parties role="inventor"><us-party><name><name>Ünal</name></name></us-party></us-parties>',
    "<classification-national><main-classification>4/1</main-classification>"
    "</classification-national>",
    "<classification-national/>",
    "<inventors><inventor><name><first-name> Ann</first-name><last-name>Lee\n Roe</last-name>"
    "</name></inventor><inventor/><inventor><name/></inventor></inventors>",
    "<inventors><inventor><name><last-name>Acme</last-name></name></inventor></inventors>",
    "<assignees><assignee><name>Acme</name></assignee><assignee><name/></assignee></assignees>",
]
CITATION_TEMPLATE = (
    "<us-references-cited><us-citation><patcit><document-id><doc-number>{}</doc-number>"
    "</document-id></patcit></us-citation></us-references-cited>"
)
XML_PROLOG = '<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE us-patent-grant SYSTEM "g.dtd" [ ]>\n'


def write(output_dir: Path, empty: bool = False) -> str:
    rng = Random(7)
    for table, records in (
        _generate_delivery_tables(rng)
        | _generate_store_tables(rng)
        | _generate_grant_files(rng)
    ).items():
        write_parquet(
            output_dir / f"{table.name}.parquet", table, [] if empty else records
        )
    return str(output_dir)


def _random_date(rng: Random) -> date:
    boundary_dates = [
        date(2003, 12, 31),
        date(2004, 1, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    in_range_date = date(2004, 1, 1) + timedelta(rng.randrange(7600))
    return rng.choice(boundary_dates) if rng.random() < 0.15 else in_range_date


def _text(rng: Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 4, 9, 9, 400])))


def _generate_delivery_tables(rng: Random) -> dict:
    choice = rng.choice

    def format_raw_field(value: str) -> str | None:
        templates = ['"{}"'] * 12 + [
            "{}",
            '"""{}"""',
            f'{NO_BREAK}"{{}}" ',
            '"{}',
            '""',
            '"',
            "",
        ]
        return choice(templates).format(value) or None

    def make_rows(count: int, make_values) -> list[tuple]:
        line_numbers = rng.sample(range(-5, 10**12), count)
        return [
            (number, *map(format_raw_field, [choice(PATENT_IDS), *make_values()]))
            for number in line_numbers
        ]

    def make_patent_values() -> list[str]:
        date_str = choice(BAD_DATES) if rng.random() < 0.2 else str(_random_date(rng))
        return ["utility", date_str, choice(NAMES)]

    return {
        schemas.RAW_PATENTS: make_rows(250, make_patent_values),
        schemas.RAW_INVENTORS: make_rows(
            500,
            lambda: [
                choice(INVENTOR_IDS),
                choice(NAMES),
                choice(NAMES),
                choice(RAW_COUNTRIES),
            ],
        ),
        schemas.RAW_ASSIGNEES: make_rows(
            300,
            lambda: [
                choice(COMPANY_IDS),
                choice(COMPANY_NAMES),
                choice(NAMES),
                choice(NAMES),
            ],
        ),
        schemas.RAW_ABSTRACTS: make_rows(
            200, lambda: [choice([_text(rng), *NAMES[:3]])]
        ),
        schemas.RAW_CPC: make_rows(
            400, lambda: [choice("GHY"), choice(["G01", "H04"]), choice("BF")]
        ),
    }


def _generate_store_tables(rng: Random) -> dict:
    choice = rng.choice

    def sample_ids(ids: list[str]) -> list[str]:
        return rng.sample(ids, len(ids) * 4 // 5)

    def make_patent(patent_id: str) -> tuple:
        filed, published = (
            _random_date(rng) if rng.random() < 0.9 else None for _ in range(2)
        )
        title = choice([*NAMES, "Battery\r\npack"])
        return (
            patent_id,
            title,
            choice([None, ""]),
            filed,
            published,
            None,
            None,
            choice(SECTIONS),
        )

    # Simulate key skew: one inventor, one company and one patent each account for a third of
    # the rows in their link tables. Some links are duplicates.
    def make_skewed_links(party_ids: list[str], count: int) -> list[tuple]:
        uniform_links = [(choice(PATENT_IDS), choice(party_ids)) for _ in range(count)]
        hot_party_links = [(choice(PATENT_IDS), party_ids[0]) for _ in range(count)]
        return (
            uniform_links
            + hot_party_links
            + [(PATENT_IDS[0], choice(party_ids)) for _ in range(count)]
        )

    return {
        schemas.PATENTS: [
            make_patent(patent_id) for patent_id in sample_ids(PATENT_IDS)
        ],
        schemas.INVENTORS: [
            (key, choice(NAMES), choice(COUNTRIES)) for key in sample_ids(INVENTOR_IDS)
        ],
        schemas.COMPANIES: [
            (key, choice(COMPANY_NAMES)) for key in sample_ids(COMPANY_IDS)
        ],
        schemas.PATENT_INVENTORS: make_skewed_links(INVENTOR_IDS, 150),
        schemas.PATENT_COMPANIES: make_skewed_links(COMPANY_IDS, 70),
        schemas.ABSTRACTS: [
            (key, choice([_text(rng)] * 6 + [None, WIDE_SPACE]))
            for key in sample_ids(PATENT_IDS)
        ],
    }


def _generate_grant_files(rng: Random) -> dict:
    choice = rng.choice

    def make_record() -> str:
        citations = [
            CITATION_TEMPLATE.format(choice(PATENT_IDS[:12]))
            for _ in range(rng.randrange(4))
        ]
        content = BIBLIOGRAPHY_TEMPLATE.format(
            number=choice(["", *PATENT_IDS[:40]]),
            day=choice(
                [_random_date(rng).strftime("%Y%m%d")] * 8 + ["20100230", "2010-01-05"]
            ),
            parts="".join(rng.sample(GRANT_PARTS, 5) + citations),
        )
        grant_xml = f'<us-patent-grant lang="EN">{content}</us-patent-grant>'
        invalid_records = [
            grant_xml[: rng.randrange(len(grant_xml))],
            grant_xml.replace("US", "U & S"),
            "<us-patent-grant><us-bibliographic-data-grant/></us-patent-grant>",
            "<sequence-list/>",
        ]
        return choice([grant_xml] * 12 + invalid_records)

    def make_file_content() -> str:
        records = [make_record() for _ in range(rng.randrange(1, 25))]
        concatenated = "".join(f"{XML_PROLOG}{text}\n" for text in records)
        wrapped = f'<?xml version="1.0"?><root>{"".join(records)}</root>'
        return choice(
            [concatenated, concatenated, concatenated.replace("\n", "\r\n"), wrapped]
        )

    contents = [None, "", *[make_file_content() for _ in range(14)]]
    file_rows = [
        (3 * index, f"grants_{3 * index}.xml", text)
        for index, text in enumerate(contents)
    ]
    return {
        schemas.GRANT_FILES: rng.sample(file_rows + file_rows[4:6], len(file_rows) + 2)
    }
