"""Bar and report schemas, and the roles that map source columns onto them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from barmill.errors import SettingsError

# Required columns: a bar is complete only if all of them are populated.
BAR_COLUMNS = (
    "isin",
    "mnemonic",
    "trade_date",
    "trade_time",
    "start_price",
    "end_price",
    "min_price",
    "max_price",
    "traded_volume",
)

BAR_SCHEMA = """
    isin string, mnemonic string, trade_date date, trade_time string, start_price double,
    end_price double, min_price double, max_price double, traded_volume bigint
"""

# Bar schema of the main feed.
FEED_SCHEMA = f"""
    {BAR_SCHEMA}, security_id bigint, security_desc string, currency string,
    number_of_trades bigint, arrived_at timestamp_ntz
"""

# The nine required columns, named as in the CSV delivery headers.
BAR_FIELDS = StructType(
    [
        StructField("ISIN", StringType()),
        StructField("Mnemonic", StringType()),
        StructField("Date", DateType()),
        StructField("Time", StringType()),
        StructField("StartPrice", DoubleType()),
        StructField("EndPrice", DoubleType()),
        StructField("MinPrice", DoubleType()),
        StructField("MaxPrice", DoubleType()),
        StructField("TradedVolume", LongType()),
    ]
)

# All fields a delivery can contain. Only some header layouts include the last four.
DELIVERY_FIELDS = StructType(
    [
        *BAR_FIELDS,
        StructField("SecurityID", LongType()),
        StructField("SecurityDesc", StringType()),
        StructField("Currency", StringType()),
        StructField("NumberOfTrades", LongType()),
    ]
)

# Fields imported from files in other dialects.
IMPORT_FIELDS = StructType([*BAR_FIELDS, DELIVERY_FIELDS["SecurityDesc"]])

DAY_KEY = ("isin", "trade_date")


@dataclass(frozen=True)
class BarRoles:
    """Mapping from report roles to source columns.

    A bar is complete only if all ``columns`` are populated, including those without a role.
    ``price`` is used for both the opening and the closing price.
    """

    columns: tuple[str, ...]
    instrument: str
    date: str
    time: str
    price: str
    low: str
    high: str
    volume: str

    def __post_init__(self) -> None:
        missing = [
            name for name in self.standard_names().values() if name not in self.columns
        ]
        if missing:
            raise SettingsError(
                f"Columns {missing} have a role but are not source columns"
            )

    def standard_names(self) -> dict[str, str]:
        """Map each role's standard bar table column name to its source column."""
        return {
            "isin": self.instrument,
            "trade_date": self.date,
            "trade_time": self.time,
            "start_price": self.price,
            "min_price": self.low,
            "max_price": self.high,
            "traded_volume": self.volume,
        }

    def file_schema(self) -> StructType:
        """Build the source schema, resolving types by role, then by known name, else string."""
        types = {field.name: field.dataType for field in DELIVERY_FIELDS}
        types |= dict.fromkeys((self.price, self.low, self.high), DoubleType())
        types |= {self.date: DateType(), self.volume: LongType()}
        return StructType(
            [StructField(c, types.get(c, StringType())) for c in self.columns]
        )


TABLE_ROLES = BarRoles(
    columns=BAR_COLUMNS,
    instrument="isin",
    date="trade_date",
    time="trade_time",
    price="start_price",
    low="min_price",
    high="max_price",
    volume="traded_volume",
)

FILE_ROLES = BarRoles(
    columns=tuple(BAR_FIELDS.names),
    instrument="ISIN",
    date="Date",
    time="Time",
    price="StartPrice",
    low="MinPrice",
    high="MaxPrice",
    volume="TradedVolume",
)


@dataclass(frozen=True)
class ReportNames:
    """Report column names. The two key columns default to their source names."""

    open: str = "opening_price_eur"
    close: str = "closing_price_eur"
    low: str = "minimum_price_eur"
    high: str = "maximum_price_eur"
    volume: str = "daily_traded_volume"
    change: str = "change_prev_closing_pct"
    instrument: str | None = None
    date: str | None = None

    @property
    def measures(self) -> tuple[str, ...]:
        """The six measure names in report order."""
        return (self.open, self.close, self.low, self.high, self.volume, self.change)

    def keys(self, roles: BarRoles) -> tuple[str, str]:
        """Return the instrument and date column names, falling back to those in ``roles``."""
        return (self.instrument or roles.instrument, self.date or roles.date)

    def schema(self, roles: BarRoles) -> StructType:
        """Return the report schema for deliveries with the given roles."""
        id_type = roles.file_schema()[roles.instrument].dataType
        price_type = DoubleType()
        types = (
            id_type,
            DateType(),
            price_type,
            price_type,
            price_type,
            price_type,
            LongType(),
            price_type,
        )
        return StructType(
            list(map(StructField, (*self.keys(roles), *self.measures), types))
        )


REPORT_NAMES = ReportNames()

REPORT_SCHEMA = """
    isin string, trade_date date, opening_price_eur double, closing_price_eur double,
    minimum_price_eur double, maximum_price_eur double, daily_traded_volume bigint,
    change_prev_closing_pct double
"""
