"""Names, schemas and keys of the tables that the library reads and writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT, DATE = StringType(), DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


@dataclass(frozen=True)
class Table:
    """A table definition. The `key` columns identify its rows.

    If `order` is set, each write is sorted by those columns so that filters on them can skip files.
    """

    name: str
    key: tuple[str, ...]
    schema: StructType
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


TableReader = Callable[[Table], DataFrame]


def define_table(
    name: str, key: Sequence[str], /, sorted_by: Sequence[str] = (), **columns: DataType
) -> Table:
    fields = [StructField(column, data_type) for column, data_type in columns.items()]
    return Table(name, tuple(key), StructType(fields), tuple(sorted_by))


# A delivery consists of five raw extracts with string fields. line_no gives the order in the file.
RAW_PATENTS = define_table(
    "raw_patents",
    ["line_no"],
    line_no=LONG,
    patent_id=TEXT,
    patent_type=TEXT,
    patent_date=TEXT,
    patent_title=TEXT,
)
RAW_INVENTORS = define_table(
    "raw_inventors",
    ["line_no"],
    line_no=LONG,
    patent_id=TEXT,
    inventor_id=TEXT,
    disambig_inventor_name_first=TEXT,
    disambig_inventor_name_last=TEXT,
    location_id=TEXT,
)
RAW_ASSIGNEES = define_table(
    "raw_assignees",
    ["line_no"],
    line_no=LONG,
    patent_id=TEXT,
    assignee_id=TEXT,
    disambig_assignee_organization=TEXT,
    disambig_assignee_individual_name_first=TEXT,
    disambig_assignee_individual_name_last=TEXT,
)
RAW_ABSTRACTS = define_table(
    "raw_abstracts", ["line_no"], line_no=LONG, patent_id=TEXT, patent_abstract=TEXT
)
RAW_CPC = define_table(
    "raw_cpc",
    ["line_no"],
    line_no=LONG,
    patent_id=TEXT,
    cpc_section=TEXT,
    cpc_class=TEXT,
    cpc_subclass=TEXT,
)
DEPENDENT_EXTRACTS = (RAW_INVENTORS, RAW_ASSIGNEES, RAW_ABSTRACTS, RAW_CPC)
EXTRACTS = (RAW_PATENTS, *DEPENDENT_EXTRACTS)

# Store tables. Foreign keys are not enforced, and older stores may contain duplicate links.
PATENTS = define_table(
    "patents",
    ["patent_id"],
    sorted_by=["filing_date", "patent_id"],
    patent_id=TEXT,
    title=TEXT,
    description=TEXT,
    filing_date=DATE,
    publication_date=DATE,
    main_classification=TEXT,
    locarno_classification=TEXT,
    cpc_section=TEXT,
)
INVENTORS = define_table(
    "inventors", ["inventor_id"], inventor_id=TEXT, full_name=TEXT, country=TEXT
)
COMPANIES = define_table(
    "companies", ["company_id"], company_id=TEXT, company_name=TEXT
)
PATENT_INVENTORS = define_table(
    "patent_inventors", ["patent_id", "inventor_id"], patent_id=TEXT, inventor_id=TEXT
)
PATENT_COMPANIES = define_table(
    "patent_companies", ["patent_id", "company_id"], patent_id=TEXT, company_id=TEXT
)
ABSTRACTS = define_table(
    "g_abstract", ["patent_id"], patent_id=TEXT, abstract_text=TEXT
)
STORE_TABLES = (
    PATENTS,
    INVENTORS,
    COMPANIES,
    PATENT_INVENTORS,
    PATENT_COMPANIES,
    ABSTRACTS,
)

# Pre-aggregated counts, derived from the store.
YEARLY_SUMMARY = define_table(
    "patent_yearly_summary",
    ["year", "cpc_section", "country"],
    year=INT,
    cpc_section=TEXT,
    country=TEXT,
    count=LONG,
)
COMPANY_SUMMARY = define_table(
    "company_yearly_summary",
    ["year", "company_id"],
    year=INT,
    company_id=TEXT,
    count=LONG,
    type=TEXT,
)
MONTHLY_SUMMARY = define_table(
    "monthly_volume_summary", ["month"], month=DATE, count=LONG
)
SUMMARY_TABLES = (YEARLY_SUMMARY, COMPANY_SUMMARY, MONTHLY_SUMMARY)
# Intermediate table that feeds the yearly summary and all other counts by country.
COUNTRY_CUBE = Table("country_cube", YEARLY_SUMMARY.key, YEARLY_SUMMARY.schema)
DERIVED_TABLES = (COUNTRY_CUBE, *SUMMARY_TABLES)

# Bulk XML files, one row per download (duplicates are possible), and each grant's latest version.
GRANT_FILES = define_table(
    "grant_files", [], file_no=LONG, file_name=TEXT, content=TEXT
)
GRANTS = define_table(
    "grants",
    ["doc_number"],
    sorted_by=["doc_number"],
    doc_number=TEXT,
    title=TEXT,
    country=TEXT,
    date_publ=TEXT,
    applicants=TEXT,
    inventors=TEXT,
    classifications=TEXT,
    file_no=LONG,
    record_no=INT,
)
