"""Declared schemas of the five pharmacy tables.

The column order, types, primary keys, references, required columns and
length limits below are the data model every job relies on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    # column -> maximum length in characters
    lengths: dict[str, int] = field(default_factory=dict)
    # columns declared NOT NULL besides the key
    required: tuple[str, ...] = ()
    # column -> (parent table, parent key)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    # column -> default used when the column is absent from a file
    defaults: dict[str, object] = field(default_factory=dict)
    # other spellings accepted for each column when conforming a file
    aliases: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


MEDICINES = TableSpec(
    name="medicines",
    schema=_struct(
        ("medicine_id", T.StringType()),
        ("brand_name", T.StringType()),
        ("active_ingredient", T.StringType()),
        ("category", T.StringType()),
        ("manufacturer", T.StringType()),
        ("dosage_form", T.StringType()),
        ("requires_prescription", T.StringType()),
    ),
    key="medicine_id",
    lengths={
        "medicine_id": 10,
        "brand_name": 150,
        "active_ingredient": 500,
        "category": 150,
        "manufacturer": 150,
        "dosage_form": 100,
        "requires_prescription": 50,
    },
    aliases={
        "medicine_id": ("MedicineID",),
        "brand_name": ("BrandName",),
        "active_ingredient": ("Active_ingredient", "ActiveIngredient"),
        "category": ("Category",),
        "manufacturer": ("Manufacturer",),
        "dosage_form": ("Dosage_form", "DosageForm"),
        "requires_prescription": ("RequiresPrescription",),
    },
)

BATCHES = TableSpec(
    name="batches",
    schema=_struct(
        ("batch_id", T.StringType()),
        ("medicine_id", T.StringType()),
        ("supplier_name", T.StringType()),
        ("stock_quantity", T.IntegerType()),
        ("wholesale_price", MONEY),
        ("retail_price", MONEY),
        ("manufacture_date", T.DateType()),
        ("expiry_date", T.DateType()),
    ),
    key="batch_id",
    lengths={"batch_id": 15, "medicine_id": 10, "supplier_name": 100},
    required=("stock_quantity", "wholesale_price", "retail_price"),
    references={"medicine_id": ("medicines", "medicine_id")},
    aliases={
        "batch_id": ("BatchID",),
        "medicine_id": ("MedicineID",),
        "supplier_name": ("SupplierName",),
        "stock_quantity": ("StockQuantity",),
        "wholesale_price": ("WholesalePrice",),
        "retail_price": ("RetailPrice",),
        "manufacture_date": ("ManufactureDate",),
        "expiry_date": ("ExpiryDate",),
    },
)

MEMBERS = TableSpec(
    name="members",
    schema=_struct(
        ("member_id", T.StringType()),
        ("name", T.StringType()),
        ("phone_number", T.StringType()),
        ("registration_date", T.DateType()),
        ("loyalty_points_balance", T.IntegerType()),
    ),
    key="member_id",
    lengths={"member_id": 10, "name": 100, "phone_number": 15},
    required=("name",),
    defaults={"loyalty_points_balance": 0},
    aliases={
        "member_id": ("MemberID", "CustomerID"),
        "name": ("Name",),
        "phone_number": ("PhoneNumber",),
        "registration_date": ("RegistrationDate",),
        "loyalty_points_balance": ("LoyaltyPointsBalance",),
    },
)

INVOICES = TableSpec(
    name="invoices",
    schema=_struct(
        ("invoice_id", T.StringType()),
        ("member_id", T.StringType()),
        ("transaction_date", T.TimestampNTZType()),
        ("total_amount", MONEY),
        ("payment_method", T.StringType()),
        ("cashier_id", T.StringType()),
    ),
    key="invoice_id",
    lengths={"invoice_id": 15, "member_id": 10, "payment_method": 50, "cashier_id": 10},
    references={"member_id": ("members", "member_id")},
    aliases={
        "invoice_id": ("InvoiceID",),
        "member_id": ("MemberID", "CustomerID"),
        "transaction_date": ("TransactionDate",),
        "total_amount": ("TotalAmount",),
        "payment_method": ("PaymentMethod",),
        "cashier_id": ("CashierID",),
    },
)

INVOICE_LINES = TableSpec(
    name="invoice_lines",
    schema=_struct(
        ("line_id", T.StringType()),
        ("invoice_id", T.StringType()),
        ("batch_id", T.StringType()),
        ("quantity_sold", T.IntegerType()),
        ("price_at_sale", MONEY),
        ("line_total", MONEY),
    ),
    key="line_id",
    lengths={"line_id": 20, "invoice_id": 15, "batch_id": 15},
    required=("quantity_sold", "price_at_sale", "line_total"),
    references={
        "invoice_id": ("invoices", "invoice_id"),
        "batch_id": ("batches", "batch_id"),
    },
    aliases={
        "line_id": ("ItemID", "LineID"),
        "invoice_id": ("InvoiceID",),
        "batch_id": ("BatchID",),
        "quantity_sold": ("QuantitySold",),
        "price_at_sale": ("PriceAtSale",),
        "line_total": ("LineTotal",),
    },
)

# Goods received and shelf counts. The log is read where an analysis needs it; it is not one of
# the tables that a store must have.
STOCK_LOG = TableSpec(
    name="stock_log",
    schema=_struct(
        ("entry_id", T.LongType()),
        ("batch_id", T.StringType()),
        ("entry_date", T.DateType()),
        ("entry_type", T.StringType()),
        ("quantity", T.IntegerType()),
    ),
    key="entry_id",
    references={"batch_id": ("batches", "batch_id")},
)

# Parents come before children, so saving in this order keeps references valid.
TABLES: dict[str, TableSpec] = {
    t.name: t for t in (MEDICINES, BATCHES, MEMBERS, INVOICES, INVOICE_LINES)
}
TABLE_NAMES: tuple[str, ...] = tuple(TABLES)
