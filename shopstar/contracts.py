"""Declared contracts of the raw layer.

Every source table of the shop is copied into a raw table with a fixed column
list and fixed types.  The contract of a table records, per column, the type
the source delivers, the raw type it is converted to, the maximum text length,
whether the column is required, and a comment stored with the column.  It also
records the table's key and its references to other raw tables.  Extraction,
constraint checks and quarantine all read these declarations, so a column is
described in one place only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
STAMP = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)

# Source-side types as the shop database delivers them.
SRC_MONEY = T.DecimalType(20, 4)
SRC_QTY = T.DecimalType(12, 4)
SRC_ATTR = T.DecimalType(20, 6)

# Text length used where the raw layer declares no narrower one.
DEFAULT_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Column:
    """One raw column: its source type, raw type and constraints."""

    name: str
    source_type: T.DataType
    raw_type: T.DataType
    required: bool = False
    max_length: int | None = None
    comment: str = ""
    # Kept only in the source; the raw table does not copy it.
    source_only: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.raw_type, T.StringType)


@dataclass(frozen=True)
class Reference:
    """A declared reference from a child column to a parent table's key."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableContract:
    """Columns, key and references of one raw table."""

    name: str
    columns: tuple[Column, ...]
    references: tuple[Reference, ...] = field(default_factory=tuple)
    description: str = ""

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def raw_columns(self) -> list[Column]:
        return [c for c in self.columns if not c.source_only]

    @property
    def source_columns(self) -> list[Column]:
        return list(self.columns)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def source_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.source_type, True) for c in self.columns])

    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c.name, c.raw_type, True, {"comment": c.comment} if c.comment else {})
                for c in self.raw_columns
            ]
        )


def _text(name: str, length: int = DEFAULT_TEXT_LENGTH, comment: str = "", required: bool = False) -> Column:
    return Column(name, TEXT, TEXT, required=required, max_length=length, comment=comment)


def _id(name: str, comment: str = "", required: bool = False) -> Column:
    return Column(name, LONG, LONG, required=required, comment=comment)


def _stamp(name: str, comment: str = "") -> Column:
    return Column(name, STAMP, STAMP, comment=comment)


CUSTOMER_ENTITY = TableContract(
    "customer_entity",
    (
        _id("entity_id", "Customer account id", required=True),
        _id("group_id", "Customer group id; not checked against the groups", required=True),
        _stamp("created_at", "Account creation time, whole seconds"),
        _stamp("updated_at", "Last account change, whole seconds"),
    ),
    description="Customer accounts without personal data",
)

CUSTOMER_GROUP = TableContract(
    "customer_group",
    (
        _id("customer_group_id", "Customer group id", required=True),
        _text("customer_group_code", 32, "Group code as stored, untrimmed", required=True),
    ),
    description="Customer groups",
)

SUBACCOUNT = TableContract(
    "cminds_multiuseraccounts_subaccount",
    (
        _id("entity_id", "Link id", required=True),
        _id("customer_id", "The subaccount", required=True),
        _id("parent_customer_id", "Its master account", required=True),
    ),
    (
        Reference("customer_id", "customer_entity", "entity_id"),
        Reference("parent_customer_id", "customer_entity", "entity_id"),
    ),
    description="Subaccount to master account links",
)

SALES_ORDER = TableContract(
    "sales_order",
    (
        _id("entity_id", "Order id", required=True),
        _id("customer_id", "Buyer; NULL for guest orders"),
        _id("customer_group_id", "Buyer's group at order time"),
        _text("status", 32, "Order status"),
        Column("total_qty_ordered", SRC_QTY, INT, comment="Ordered quantity, whole units"),
        Column("subtotal", SRC_MONEY, MONEY, comment="Subtotal, two decimals"),
        Column("shipping_amount", SRC_MONEY, MONEY, comment="Shipping, two decimals"),
        Column("shipping_tax_amount", SRC_MONEY, MONEY, comment="Tax on shipping, two decimals"),
        Column("discount_amount", SRC_MONEY, MONEY, comment="Discount (zero or negative), two decimals"),
        _text("coupon_code", comment="Coupon as typed"),
        Column(
            "grand_total", SRC_MONEY, TEXT, max_length=DEFAULT_TEXT_LENGTH, comment="Grand total as decimal text"
        ),
        _id("shipping_address_id", "Shipping address row id", required=True),
        _stamp("created_at", "Order time, whole seconds"),
        _stamp("updated_at", "Last order change, whole seconds"),
    ),
    (Reference("customer_id", "customer_entity", "entity_id"),),
    description="Order headers",
)

SALES_ORDER_ADDRESS = TableContract(
    "sales_order_address",
    (
        _id("entity_id", "Order address id", required=True),
        _id("parent_id", "Order id", required=True),
        _id("customer_address_id", "Saved address used, if any", required=True),
        _text("region", comment="Region name"),
        Column("region_id", INT, INT, comment="Region id"),
        _text("city", comment="City"),
        _text("postcode", 20, "Postcode as text, leading zeros kept"),
        _text("country_id", 10, "Country code"),
        _text("address_type", 50, "billing or shipping"),
    ),
    (Reference("parent_id", "sales_order", "entity_id"),),
    description="Addresses used on orders, without names, streets or phones",
)

SALES_ORDER_ITEM = TableContract(
    "sales_order_item",
    (
        _id("item_id", "Order line id", required=True),
        _id("order_id", "Order id", required=True),
        _id("parent_item_id", "Parent line of a configurable product's child line"),
        _id("quote_item_id", "Quote line id"),
        _id("product_id", "Logical reference to the product; may point at deleted products"),
        _text("product_type", 50, "Product type"),
        _text("sku", comment="SKU at order time"),
        _text("name", comment="Product name at order time"),
        Column("qty_ordered", SRC_QTY, INT, comment="Ordered quantity, whole units"),
        Column("base_cost", SRC_MONEY, MONEY, comment="Cost, two decimals"),
        _text("supplier", comment="Supplier as text"),
    ),
    (Reference("order_id", "sales_order", "entity_id"),),
    description="Order lines",
)

PRODUCT = TableContract(
    "catalog_product_entity",
    (
        _id("entity_id", "Product id", required=True),
        _text("type_id", 50, "simple, configurable, virtual, bundle or downloadable"),
        _text("sku", 64, "SKU"),
        Column("has_options", INT, INT, comment="Has options flag"),
        Column("required_options", INT, INT, comment="Required options flag"),
    ),
    description="Product entities",
)

PRODUCT_DECIMAL = TableContract(
    "catalog_product_entity_decimal",
    (
        _id("value_id", "Value row id", required=True),
        Column("attribute_id", INT, INT, required=True, comment="Attribute id"),
        Column("store_id", INT, INT, required=True, source_only=True),
        _id("entity_id", "Product id", required=True),
        Column("value", SRC_ATTR, MONEY, comment="Value, two decimals; store not kept"),
    ),
    (Reference("entity_id", "catalog_product_entity", "entity_id"),),
    description="Numeric product attribute values",
)

PRODUCT_VARCHAR = TableContract(
    "catalog_product_entity_varchar",
    (
        _id("value_id", "Value row id", required=True),
        Column("attribute_id", INT, INT, required=True, comment="Attribute id"),
        Column("store_id", INT, INT, required=True, comment="Store; 0 is the default store"),
        _id("entity_id", "Product id", required=True),
        _text("value", comment="Text value"),
    ),
    (Reference("entity_id", "catalog_product_entity", "entity_id"),),
    description="Text product attribute values",
)

PRODUCT_LINK = TableContract(
    "catalog_product_super_link",
    (
        _id("link_id", "Link id", required=True),
        _id("product_id", "Variant product", required=True),
        _id("parent_id", "Configurable parent product", required=True),
    ),
    (
        Reference("product_id", "catalog_product_entity", "entity_id"),
        Reference("parent_id", "catalog_product_entity", "entity_id"),
    ),
    description="Variant to configurable product links",
)

CATEGORY = TableContract(
    "catalog_category_entity",
    (
        _id("entity_id", "Category id", required=True),
        _id("parent_id", "Parent category; not checked"),
        _text("path", comment="Ids from the root, joined by /"),
        Column("position", INT, INT, comment="Position among siblings"),
        Column("level", INT, INT, comment="Depth in the tree"),
        Column("children_count", INT, INT, comment="Descendant count as stored"),
    ),
    description="Category tree",
)

CATEGORY_PRODUCT = TableContract(
    "catalog_category_product",
    (
        _id("entity_id", "Membership id", required=True),
        _id("category_id", "Category", required=True),
        _id("product_id", "Product", required=True),
        Column("position", INT, INT, comment="Position in the category"),
    ),
    (
        Reference("category_id", "catalog_category_entity", "entity_id"),
        Reference("product_id", "catalog_product_entity", "entity_id"),
    ),
    description="Product membership in categories",
)

RAW_TABLES: dict[str, TableContract] = {
    c.name: c
    for c in (
        CUSTOMER_ENTITY,
        CUSTOMER_GROUP,
        SUBACCOUNT,
        SALES_ORDER,
        SALES_ORDER_ADDRESS,
        SALES_ORDER_ITEM,
        PRODUCT,
        PRODUCT_VARCHAR,
        PRODUCT_DECIMAL,
        PRODUCT_LINK,
        CATEGORY,
        CATEGORY_PRODUCT,
    )
}


CUSTOMER_ADDRESS = TableContract(
    "customer_address_entity",
    (
        _id("entity_id", "Saved address id", required=True),
        _id("parent_id", "Customer", required=True),
        _text("region", comment="Region name"),
        _text("city", comment="City"),
        _text("postcode", 10, "Postcode as text"),
        _stamp("created_at", "Creation time, whole seconds"),
        _stamp("updated_at", "Last change, whole seconds"),
    ),
    (Reference("parent_id", "customer_entity", "entity_id"),),
    description="Addresses saved to customer profiles, without names, streets or phones",
)

ATTRIBUTE = TableContract(
    "eav_attribute",
    (
        _id("attribute_id", "Attribute id", required=True),
        Column("entity_type_id", INT, INT, required=True, comment="Entity type the attribute belongs to"),
        _text("attribute_code", comment="Attribute code"),
        _text("frontend_label", comment="Label shown in the shop"),
    ),
    description="Attribute definitions",
)

ATTRIBUTE_OPTION = TableContract(
    "eav_attribute_option",
    (
        _id("option_id", "Option id", required=True),
        Column("attribute_id", INT, INT, required=True, comment="Attribute of the option"),
        Column("sort_order", INT, INT, comment="Sort order"),
    ),
    (Reference("attribute_id", "eav_attribute", "attribute_id"),),
    description="Dropdown options of select attributes",
)

OPTION_LABEL = TableContract(
    "eav_attribute_option_value",
    (
        _id("value_id", "Label row id", required=True),
        _id("option_id", "Option", required=True),
        Column("store_id", INT, INT, required=True, comment="Store; 0 is the default store"),
        _text("value", comment="Label"),
    ),
    (Reference("option_id", "eav_attribute_option", "option_id"),),
    description="Option labels per store",
)

PRODUCT_INT = TableContract(
    "catalog_product_entity_int",
    (
        _id("value_id", "Value row id", required=True),
        Column("attribute_id", INT, INT, required=True, comment="Attribute id"),
        _id("entity_id", "Product id", required=True),
        Column("value", INT, INT, comment="Integer value, e.g. a dropdown option id"),
    ),
    (
        Reference("entity_id", "catalog_product_entity", "entity_id"),
        Reference("attribute_id", "eav_attribute", "attribute_id"),
    ),
    description="Integer product attribute values",
)

CATEGORY_VARCHAR = TableContract(
    "catalog_category_entity_varchar",
    (
        _id("value_id", "Value row id", required=True),
        _id("entity_id", "Category id", required=True),
        Column("attribute_id", INT, INT, required=True, comment="Attribute id"),
        _text("value", comment="Text value"),
    ),
    (
        Reference("entity_id", "catalog_category_entity", "entity_id"),
        Reference("attribute_id", "eav_attribute", "attribute_id"),
    ),
    description="Text category attribute values",
)

# Tables that a shop may or may not expose; each is copied and used when present.
OPTIONAL_TABLES: dict[str, TableContract] = {
    c.name: c
    for c in (CUSTOMER_ADDRESS, ATTRIBUTE, ATTRIBUTE_OPTION, OPTION_LABEL, PRODUCT_INT, CATEGORY_VARCHAR)
}

ALL_TABLES: dict[str, TableContract] = {**RAW_TABLES, **OPTIONAL_TABLES}


@dataclass(frozen=True)
class AttributeIds:
    """Attribute ids of one shop installation, used when flattening EAV rows."""

    category_name: int = 42
    product_name: int = 70
    price: int = 74
    cost: int = 78
    weight: int = 79
    shipping_cost: int = 189
    supplier: int = 174

    def product_numeric(self) -> dict[str, int]:
        return {"price": self.price, "cost": self.cost, "weight": self.weight, "shipping_cost": self.shipping_cost}


DEFAULT_ATTRIBUTES = AttributeIds()

# Case- and accent-insensitive comparison used for address types and for the
# greatest name among attribute values.
DEFAULT_COLLATION = "UNICODE_CI_AI"
