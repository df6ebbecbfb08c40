"""Declared data models: one schema per table, with keys and references.

Two models are declared. The order model holds seven tables of a sales
database; its money, quantity and rate columns are stored as doubles and
declared as ``decimal(18,2)``, and its two timestamps are declared as dates.
The library model holds the nine tables of a lending library and declares the
types the tables are exported with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.column`` refers to ``parent.parent_column``."""
    child: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableModel:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


@dataclass(frozen=True)
class DataModel:
    tables: dict[str, TableModel]
    references: tuple[Reference, ...] = field(default_factory=tuple)

    def table(self, name: str) -> TableModel:
        return self.tables[name]

    def children_of(self, parent: str) -> list[Reference]:
        return [r for r in self.references if r.parent == parent and r.child != parent]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


MONEY = T.DecimalType(18, 2)
LIB_MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
I, L, S, D, B = T.IntegerType(), T.LongType(), T.StringType(), T.DateType(), T.BooleanType()

# Order tables as stored: doubles and timestamps.
ORDER_STORED = {
    "region": _struct(("r_regionkey", I), ("r_name", S)),
    "nation": _struct(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "customer": _struct(("c_custkey", L), ("c_name", S), ("c_nationkey", I),
                        ("c_acctbal", T.DoubleType()), ("c_mktsegment", S)),
    "supplier": _struct(("s_suppkey", L), ("s_name", S), ("s_nationkey", I),
                        ("s_acctbal", T.DoubleType())),
    "part": _struct(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S),
                    ("p_size", I), ("p_retailprice", T.DoubleType())),
    "orders": _struct(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
                      ("o_totalprice", T.DoubleType()), ("o_orderdate", TS),
                      ("o_orderpriority", S)),
    "lineitem": _struct(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L),
                        ("l_linenumber", I), ("l_quantity", T.DoubleType()),
                        ("l_extendedprice", T.DoubleType()), ("l_discount", T.DoubleType()),
                        ("l_tax", T.DoubleType()), ("l_returnflag", S), ("l_linestatus", S),
                        ("l_shipdate", TS)),
}

# Order tables as declared: money, quantities and rates as decimals, dates as dates.
ORDER_DECLARED = {
    "region": ORDER_STORED["region"],
    "nation": ORDER_STORED["nation"],
    "customer": _struct(("c_custkey", L), ("c_name", S), ("c_nationkey", I),
                        ("c_acctbal", MONEY), ("c_mktsegment", S)),
    "supplier": _struct(("s_suppkey", L), ("s_name", S), ("s_nationkey", I),
                        ("s_acctbal", MONEY)),
    "part": _struct(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S),
                    ("p_size", I), ("p_retailprice", MONEY)),
    "orders": _struct(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
                      ("o_totalprice", MONEY), ("o_orderdate", D), ("o_orderpriority", S)),
    "lineitem": _struct(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L),
                        ("l_linenumber", I), ("l_quantity", MONEY), ("l_extendedprice", MONEY),
                        ("l_discount", MONEY), ("l_tax", MONEY), ("l_returnflag", S),
                        ("l_linestatus", S), ("l_shipdate", D)),
}

ORDER_MODEL = DataModel(
    tables={
        "region": TableModel("region", ORDER_DECLARED["region"], ("r_regionkey",)),
        "nation": TableModel("nation", ORDER_DECLARED["nation"], ("n_nationkey",)),
        "customer": TableModel("customer", ORDER_DECLARED["customer"], ("c_custkey",)),
        "supplier": TableModel("supplier", ORDER_DECLARED["supplier"], ("s_suppkey",)),
        "part": TableModel("part", ORDER_DECLARED["part"], ("p_partkey",)),
        "orders": TableModel("orders", ORDER_DECLARED["orders"], ("o_orderkey",)),
        "lineitem": TableModel("lineitem", ORDER_DECLARED["lineitem"]),
    },
    references=(
        Reference("nation", "n_regionkey", "region", "r_regionkey"),
        Reference("customer", "c_nationkey", "nation", "n_nationkey"),
        Reference("supplier", "s_nationkey", "nation", "n_nationkey"),
        Reference("orders", "o_custkey", "customer", "c_custkey"),
        Reference("lineitem", "l_orderkey", "orders", "o_orderkey"),
        Reference("lineitem", "l_partkey", "part", "p_partkey"),
        Reference("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ),
)

ADDRESS = _struct(("street", S), ("city", S), ("postcode", S))

LIBRARY_DECLARED = {
    "branches": _struct(("branch_id", I), ("code", S), ("name", S), ("city", S),
                        ("parent_branch_id", I), ("opened_on", D), ("is_open", B)),
    "genres": _struct(("genre_id", I), ("name", S), ("parent_genre_id", I)),
    "patrons": _struct(("patron_id", L), ("card_number", S), ("first_name", S),
                       ("last_name", S), ("birth_date", D), ("national_id", S), ("email", S),
                       ("address", ADDRESS), ("home_branch_id", I), ("joined_at", TS),
                       ("status", S)),
    "titles": _struct(("title_id", L), ("isbn", S), ("title", S),
                      ("authors", T.ArrayType(S, True)), ("genre_id", I), ("publisher", S),
                      ("pub_year", I), ("language", S), ("list_price", LIB_MONEY)),
    "copies": _struct(("copy_id", L), ("barcode", S), ("title_id", L), ("branch_id", I),
                      ("acquired_on", D), ("shelf", S), ("state", S), ("price", LIB_MONEY)),
    "loans": _struct(("loan_id", L), ("copy_id", L), ("patron_id", L), ("branch_id", I),
                     ("loaned_at", TS), ("due_at", TS), ("returned_at", TS), ("renewals", I),
                     ("channel", S), ("recorded_at", TS)),
    "reservations": _struct(("reservation_id", L), ("title_id", L), ("patron_id", L),
                            ("pickup_branch_id", I), ("placed_at", TS), ("status", S),
                            ("fulfilled_loan_id", L), ("updated_at", TS)),
    "payments": _struct(("payment_id", L), ("patron_id", L), ("loan_id", L), ("kind", S),
                        ("amount", LIB_MONEY), ("currency", S), ("paid_at", TS), ("method", S)),
    "patron_changes": _struct(("change_id", L), ("patron_id", L), ("op", S), ("changed_at", TS),
                              ("first_name", S), ("last_name", S), ("email", S),
                              ("home_branch_id", I), ("status", S)),
}

# Late fees per branch, kept apart from the lending tables that are exported and checked together.
FEE_SCHEDULE = _struct(("fee_id", L), ("branch_id", I), ("valid_from", D), ("fee_per_day", LIB_MONEY), ("currency", S))

LIBRARY_MODEL = DataModel(
    tables={
        "branches": TableModel("branches", LIBRARY_DECLARED["branches"], ("branch_id",)),
        "genres": TableModel("genres", LIBRARY_DECLARED["genres"], ("genre_id",)),
        "patrons": TableModel("patrons", LIBRARY_DECLARED["patrons"], ("patron_id",),
                              ("card_number",)),
        "titles": TableModel("titles", LIBRARY_DECLARED["titles"], ("title_id",)),
        "copies": TableModel("copies", LIBRARY_DECLARED["copies"], ("copy_id",), ("barcode",)),
        "loans": TableModel("loans", LIBRARY_DECLARED["loans"], ("loan_id",)),
        "reservations": TableModel("reservations", LIBRARY_DECLARED["reservations"],
                                   ("reservation_id",)),
        "payments": TableModel("payments", LIBRARY_DECLARED["payments"], ("payment_id",)),
        "patron_changes": TableModel("patron_changes", LIBRARY_DECLARED["patron_changes"]),
    },
    references=(
        Reference("patrons", "home_branch_id", "branches", "branch_id"),
        Reference("copies", "title_id", "titles", "title_id"),
        Reference("copies", "branch_id", "branches", "branch_id"),
        Reference("loans", "copy_id", "copies", "copy_id"),
        Reference("loans", "patron_id", "patrons", "patron_id"),
        Reference("loans", "branch_id", "branches", "branch_id"),
        Reference("reservations", "title_id", "titles", "title_id"),
        Reference("reservations", "patron_id", "patrons", "patron_id"),
        Reference("reservations", "pickup_branch_id", "branches", "branch_id"),
        Reference("reservations", "fulfilled_loan_id", "loans", "loan_id"),
        Reference("payments", "patron_id", "patrons", "patron_id"),
        Reference("payments", "loan_id", "loans", "loan_id"),
        Reference("titles", "genre_id", "genres", "genre_id"),
        Reference("genres", "parent_genre_id", "genres", "genre_id"),
        Reference("branches", "parent_branch_id", "branches", "branch_id"),
    ),
)

ORDER_TABLES = tuple(ORDER_STORED)
LIBRARY_TABLES = tuple(LIBRARY_DECLARED)
