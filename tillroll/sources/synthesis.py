"""Retail tables made from nothing but their sizes.

Every value is a hash of its row's number, the column's name and a seed, so any task can
make any row, in any order, and a rerun makes the same table. Rows come from
``spark.range``: work and storage grow with the sizes, and nothing passes the driver.

Values hang together as a business's do. A ticket or order has one customer, day and
outlet; money follows from quantity and prices; a return belongs to a line that was sold
and comes later; keys find their rows in the other tables. Some items and customers are
far more common than others, sales peak before the year's end, and one value in fifty is
missing outside the keys of a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType

from tillroll.functions.calendar import julian
from tillroll.sources import schema as _schema

FIRST_DAY, LAST_DAY = "1995-01-01", "2005-12-31"
FIRST_SALE, LAST_SALE = julian("1998-01-02"), julian("2002-12-31")
TODAY = "2003-01-08"
MISSING = 50

# Names that reports select by.
CATEGORIES = ("Books", "Children", "Electronics", "Home", "Jewelry", "Men", "Music", "Shoes", "Sports", "Women")
CLASSES = ("accent", "classical", "dresses", "fragrances", "maternity", "pants", "personal", "portable", "reference", "self-help", "stereo", "swimwear")
COLORS = ("blue", "burlywood", "chiffon", "floralwhite", "green", "indian", "khaki", "medium", "pale", "powder", "purple", "red", "slate", "spring", "white")
UNITS = ("Bunch", "Bundle", "Case", "Dozen", "Each", "Gross", "Ounce", "Oz", "Pound", "Ton")
SIZES = ("N/A", "economy", "extra large", "large", "medium", "petite", "small")
STATES = ("CA", "GA", "IL", "IN", "KY", "NM", "OH", "TN", "TX", "VA", "WA")
CITIES = ("Ashford", "Brookvale", "Cedar Hill", "Eastwick", "Fernley", "Glenmoor", "Millbridge", "Northgate", "Oakham", "Westbury")
EDUCATION = ("Primary", "Secondary", "College", "2 yr Degree", "4 yr Degree", "Advanced Degree", "Unknown")
POTENTIALS = ("0-500", "501-1000", "1001-5000", "5001-10000", ">10000", "Unknown")
CARRIERS = ("DHL", "BARIAN", "UPS", "FEDEX", "USPS")
REASONS = ("Did not fit", "Did not like the color", "Found a better price", "Gift exchange", "Not the product that was ordered", "Parts missing", "Stopped working")

#: Rows of the tables that stay the same at every scale.
FIXED = {"customer_demographics": 1_920_800, "household_demographics": 7200, "income_band": 20, "promotion": 300, "warehouse": 5,
         "ship_mode": 20, "call_center": 6, "catalog_page": 1200, "web_page": 60, "web_site": 30, "reason": len(REASONS)}

#: Which table a key column of another table points into.
POINTS = {"item_sk": "item", "customer_sk": "shopper", "addr_sk": "customer_address", "store_sk": "store", "cdemo_sk": "customer_demographics",
          "hdemo_sk": "household_demographics", "promo_sk": "promotion", "warehouse_sk": "warehouse", "ship_mode_sk": "ship_mode",
          "call_center_sk": "call_center", "catalog_page_sk": "catalog_page", "web_page_sk": "web_page", "web_site_sk": "web_site", "reason_sk": "reason"}

CHANNELS = {"store_sales": ("ss", "ss_ticket_number", "store_returns", "sr"), "catalog_sales": ("cs", "cs_order_number", "catalog_returns", "cr"),
            "web_sales": ("ws", "ws_order_number", "web_returns", "wr")}


def draw(n: int, *of: str | Column) -> Column:
    """A number from 0 to ``n`` - 1, fixed by ``of``: names of what is drawn, and columns it depends on."""
    return F.pmod(F.xxhash64(*[F.lit(x) if isinstance(x, str) else x for x in of]), F.lit(n))


def skewed(n: int, *of: str | Column) -> Column:
    """As ``draw``, but low numbers are far more common: a tenth of the numbers get about half of the draws."""
    share = draw(1 << 30, *of) / float(1 << 30)
    return F.floor(share * share * share * n).cast("long")


def one_of(values: tuple, *of: str | Column) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), draw(len(values), *of).cast("int"))


def calendar(spark: SparkSession) -> DataFrame:
    """The calendar: one row per day, with sequence numbers of its week, month and quarter."""
    first = julian(FIRST_DAY)
    key, day = F.col("id"), F.col("d_date")
    df = spark.range(first, julian(LAST_DAY) + 1).withColumn("d_date", F.date_add(F.lit(FIRST_DAY).cast("date"), (key - first).cast("int")))
    year, month, quarter = F.year(day), F.month(day), F.quarter(day)
    flag = lambda c: F.when(c, "Y").otherwise("N")
    week = F.floor((key + 1) / 7) - (first + 1) // 7 + 1
    julian_of = lambda d: F.datediff(d, F.lit(FIRST_DAY).cast("date")).cast("long") + first
    holiday = ((month == 12) & F.dayofmonth(day).isin(24, 25, 26, 31)) | ((month == 1) & (F.dayofmonth(day) == 1)) | ((month == 7) & (F.dayofmonth(day) == 4))
    made = {
        "d_date_sk": key, "d_date_id": F.concat(F.lit("D"), key), "d_date": day, "d_year": year, "d_moy": month, "d_dom": F.dayofmonth(day), "d_qoy": quarter,
        "d_dow": F.dayofweek(day) - 1, "d_month_seq": (year - 1900) * 12 + month - 1, "d_week_seq": week, "d_quarter_seq": (year - 1900) * 4 + quarter - 1,
        "d_fy_year": year, "d_fy_quarter_seq": (year - 1900) * 4 + quarter - 1, "d_fy_week_seq": week, "d_day_name": F.date_format(day, "EEEE"),
        "d_quarter_name": F.concat(year, F.lit("Q"), quarter), "d_holiday": flag(holiday), "d_weekend": flag(F.dayofweek(day).isin(1, 7)),
        "d_following_holiday": flag(F.lit(False)), "d_first_dom": key - F.dayofmonth(day) + 1, "d_last_dom": julian_of(F.last_day(day)),
        "d_same_day_ly": julian_of(F.add_months(day, -12)), "d_same_day_lq": julian_of(F.add_months(day, -3)),
    } | {f"d_current_{part}": flag(F.date_trunc(part, day) == F.date_trunc(part, F.lit(TODAY).cast("date"))) for part in ("day", "week", "month", "quarter", "year")}
    return _declared(df, "date_dim", made)


def _declared(df: DataFrame, name: str, made: dict[str, Column]) -> DataFrame:
    return df.select(*[made[f.name].cast(f.dataType).alias(f.name) for f in _schema.schema(name).fields])


def place(prefix: str, seed: str, key: Column) -> dict[str, Column]:
    """Address columns that agree with each other: a city lies in one county, a county in one state and time zone."""
    city = draw(len(CITIES) * len(STATES), seed, "city", key)
    state = F.pmod(city, F.lit(len(STATES)))
    zone = F.get(F.array(*[F.lit(z) for z in (-8, -5, -6, -5, -5, -7, -5, -6, -6, -5, -8)]), state.cast("int"))
    return {
        f"{prefix}_city": F.get(F.array(*[F.lit(c) for c in CITIES]), F.floor(city / len(STATES)).cast("int")), f"{prefix}_gmt_offset": zone,
        f"{prefix}_state": F.get(F.array(*[F.lit(s) for s in STATES]), state.cast("int")),
        f"{prefix}_county": F.concat(F.get(F.array(*[F.lit(c) for c in CITIES]), F.floor(city / len(STATES)).cast("int")), F.lit(" County")),
        f"{prefix}_zip": F.lpad((city * 797 + draw(9, seed, "zip", key) + 10_000).cast("string"), 5, "0"), f"{prefix}_country": F.lit("United States"),
    }


def dimension(spark: SparkSession, name: str, rows: int, seed: str, sizes: dict[str, int]) -> DataFrame:
    """One of the declared dimensions. Columns without a rule of their own get a plain value of their type."""
    key = F.col("id")
    # One business id in four covers two versions.
    version = F.floor(key / 2) * 2 + F.when(draw(2, seed, "versions", F.floor(key / 2)) == 0, 0).otherwise(key % 2)
    pick = lambda values, column: one_of(values, seed, column, key)
    number = lambda n, column: draw(n, seed, column, key)
    category = number(len(CATEGORIES), "category")
    made = {
        "i_category_id": category + 1, "i_category": F.get(F.array(*[F.lit(c) for c in CATEGORIES]), category.cast("int")), "i_class": pick(CLASSES, "class"),
        "i_class_id": number(len(CLASSES), "class") + 1, "i_brand_id": number(900, "brand") + 1, "i_brand": F.concat(F.lit("brand "), number(900, "brand") + 1),
        "i_manufact_id": number(1000, "maker") + 1, "i_manufact": F.concat(F.lit("maker "), number(1000, "maker") % 300), "i_manager_id": number(100, "manager") + 1,
        "i_color": pick(COLORS, "color"), "i_units": pick(UNITS, "units"), "i_size": pick(SIZES, "size"), "i_current_price": number(9900, "price") / 100 + 1,
        "i_wholesale_cost": (number(9900, "price") / 100 + 1) * 0.6, "s_store_name": pick(("able", "ation", "bar", "eing", "ese", "ought"), "store"),
        "s_number_employees": number(100, "staff") + 200, "s_market_id": number(10, "market") + 1, "s_company_id": F.lit(1), "s_closed_date_sk": F.lit(None),
        "s_tax_precentage": number(12, "tax") / 100, "c_preferred_cust_flag": pick(("Y", "N"), "preferred"), "c_birth_day": number(28, "day") + 1,
        "c_birth_month": number(12, "month") + 1, "c_birth_year": number(69, "year") + 1924, "c_birth_country": F.lit("UNITED STATES"), "c_login": F.lit(None),
        "c_last_name": F.concat(F.lit("Last"), skewed(5000, seed, "last", key)), "c_first_name": F.concat(F.lit("First"), skewed(500, seed, "first", key)),
        "c_salutation": pick(("Dr.", "Miss", "Mr.", "Mrs.", "Ms.", "Sir"), "salutation"), "c_last_review_date": F.date_format(F.date_sub(F.lit(TODAY).cast("date"), number(700, "review").cast("int")), "yyyy-MM-dd"),
        "c_current_addr_sk": home(F.lit(seed), key + 1, sizes), "c_first_sales_date_sk": FIRST_SALE + number(1800, "since"), "c_first_shipto_date_sk": FIRST_SALE + number(1800, "since") + 30,
        **place("s", seed, key), **place("ca", seed, key),
    }
    out, first = {}, True
    for f in _schema.schema(name).fields:
        ending = next((end for end in POINTS if f.name.endswith(end)), None)
        if first:
            c = key + 1
        elif f.name.endswith("_rec_start_date"):
            c = F.when(version == key, F.lit("1997-03-13")).otherwise("2000-03-13").cast("date")
        elif f.name in ("i_item_id", "s_store_id", "c_customer_id", "ca_address_id"):
            c = F.lpad((version if name in ("item", "store") else key).cast("string"), 16, "A")
        elif f.name in made:
            c = made[f.name]
        elif ending:
            c = draw(sizes[POINTS[ending]], seed, f.name, key) + 1
        elif isinstance(f.dataType, (IntegerType, LongType, DecimalType)):
            c = number(100, f.name)
        elif isinstance(f.dataType, DateType):
            c = F.lit(None)
        else:
            c = F.concat(F.lit(f.name.split("_", 1)[1].replace("_", " ") + " "), number(1000, f.name))
        named = first or f.name.endswith("_id") or f.name.endswith("_rec_start_date")
        out[f.name], first = c if named else F.when(draw(MISSING, seed, "missing", f.name, key) > 0, c), False
    return _declared(spark.range(rows), name, out)


def home(seed: Column, customer: Column, sizes: dict[str, int]) -> Column:
    """The address of a customer."""
    return F.pmod(F.xxhash64(seed, F.lit("home"), customer), F.lit(sizes["customer_address"])) + 1


def small_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """Dimensions of fixed size. Demographics hold every combination of their values once."""
    def combined(name: str, key: str, **values: tuple | int) -> DataFrame:
        columns, step = [(F.col("id") + 1).alias(key)], 1
        for column, v in values.items():
            n = len(v) if isinstance(v, tuple) else v
            at = F.pmod(F.floor(F.col("id") / step), F.lit(n)).cast("int")
            columns.append((F.get(F.array(*[F.lit(x) for x in v]), at) if isinstance(v, tuple) else at).alias(column))
            step *= n
        return spark.range(FIXED[name]).select(*columns)

    k = F.col("id") + 1
    named = lambda name, key, **columns: spark.range(FIXED[name]).select(k.alias(key), *[c.alias(n) for n, c in columns.items()])
    text = lambda word: F.concat(F.lit(word + " "), k)
    flags = {f"p_channel_{c}": one_of(("N", "N", "N", "Y"), "promotion", c, k) for c in ("dmail", "email", "catalog", "tv", "radio", "press", "event", "demo")}
    return {
        "customer_demographics": combined("customer_demographics", "cd_demo_sk", cd_gender=("M", "F"), cd_marital_status=("M", "S", "D", "W", "U"), cd_education_status=EDUCATION,
                                          cd_purchase_estimate=tuple(range(500, 10_001, 500)), cd_credit_rating=("Good", "High Risk", "Low Risk", "Unknown"),
                                          cd_dep_count=7, cd_dep_employed_count=7, cd_dep_college_count=7),
        "household_demographics": combined("household_demographics", "hd_demo_sk", hd_income_band_sk=tuple(range(1, 21)), hd_buy_potential=POTENTIALS, hd_dep_count=10,
                                           hd_vehicle_count=tuple(range(-1, 5))),
        "income_band": named("income_band", "ib_income_band_sk", ib_lower_bound=((k - 1) * 10_000 + F.when(k > 1, 1).otherwise(0)).cast("int"), ib_upper_bound=(k * 10_000).cast("int")),
        "promotion": named("promotion", "p_promo_sk", p_promo_id=text("promotion"), **flags),
        "warehouse": named("warehouse", "w_warehouse_sk", w_warehouse_id=text("W"), w_warehouse_name=text("Warehouse"), w_warehouse_sq_ft=(k * 97_000).cast("int"), **place("w", "warehouse", k)),
        "ship_mode": named("ship_mode", "sm_ship_mode_sk", sm_type=one_of(("EXPRESS", "REGULAR", "OVERNIGHT"), "ship", k), sm_carrier=F.get(F.array(*[F.lit(c) for c in CARRIERS]), (k % len(CARRIERS)).cast("int"))),
        "call_center": named("call_center", "cc_call_center_sk", cc_call_center_id=text("CC"), cc_name=text("Call center"), cc_manager=text("Manager"), **place("cc", "center", k)),
        "catalog_page": named("catalog_page", "cp_catalog_page_sk", cp_catalog_page_id=text("CP"), cp_catalog_number=F.floor(k / 100).cast("int"), cp_catalog_page_number=(k % 100).cast("int")),
        "web_page": named("web_page", "wp_web_page_sk", wp_web_page_id=text("WP"), wp_char_count=(F.lit(4000) + k * 23).cast("int")),
        "web_site": named("web_site", "web_site_sk", web_site_id=text("WS"), web_name=text("site"), web_company_name=one_of(("able", "ation", "bar", "pri"), "site", k)),
        "reason": named("reason", "r_reason_sk", r_reason_desc=F.get(F.array(*[F.lit(r) for r in REASONS]), (k - 1).cast("int"))),
    }


def sales(spark: SparkSession, name: str, orders: int, seed: str, sizes: dict[str, int]) -> DataFrame:
    """All lines of a channel without gaps, with what its returns need: ``line`` tells the lines of an order apart."""
    prefix, number = CHANNELS[name][:2]
    order, line = F.col("id") + 1, F.col("line")
    lines = spark.range(orders).withColumn("line", F.explode(F.sequence(F.lit(0).cast("long"), draw(min(18, sizes["item"] - 1), seed, name, "lines", F.col("id")))))
    of_order = lambda what: (seed, name, what, order)
    of_line = lambda what: (seed, name, what, order, line)
    # A carrier bag (item 1) opens a third of the orders; other items of an order lie next to each other, so none comes twice.
    item = F.when((line == 0) & (draw(3, *of_order("bag")) == 0), 1).otherwise(
        F.pmod(skewed(sizes["item"] - 1, *of_order("item")) + line, F.lit(sizes["item"] - 1)) + 2)
    day = draw(LAST_SALE - FIRST_SALE + 1, *of_order("day"))
    # Three orders in ten move to the end of their year.
    late = F.floor(day / 365) * 365 + 303 + draw(60, *of_order("late"))
    sold = FIRST_SALE + F.least(F.when(draw(10, *of_order("peak")) < 3, late).otherwise(day), F.lit(LAST_SALE - FIRST_SALE))
    quantity, cost = draw(100, *of_line("quantity")) + 1, draw(9_900, *of_line("cost")) + 100  # money in cents
    listed = F.floor(cost * (100 + draw(100, *of_line("markup"))) / 100)
    price = F.floor(listed * (100 - draw(100, *of_line("discount"))) / 100)
    coupon = F.when(draw(10, *of_line("coupon")) == 0, F.floor(quantity * price / 2)).otherwise(0)
    paid, ship = quantity * price - coupon, F.floor(quantity * listed / 20)
    tax = F.floor(paid * draw(10, *of_order("tax")) / 100)
    money = {"wholesale_cost": cost, "list_price": listed, "sales_price": price, "ext_discount_amt": quantity * (listed - price), "ext_sales_price": quantity * price,
             "ext_wholesale_cost": quantity * cost, "ext_list_price": quantity * listed, "ext_tax": tax, "coupon_amt": coupon, "ext_ship_cost": ship, "net_paid": paid,
             "net_paid_inc_tax": paid + tax, "net_paid_inc_ship": paid + ship, "net_paid_inc_ship_tax": paid + ship + tax, "net_profit": paid - quantity * cost}
    buyer = skewed(sizes["shopper"], *of_order("buyer")) + 1
    made = {"sold_date_sk": sold, "sold_time_sk": draw(46_800, *of_order("time")) + 28_800, "ship_date_sk": sold + 1 + draw(120, *of_line("ship")), "item_sk": item,
            "quantity": quantity, number.removeprefix(f"{prefix}_"): order, **{column: (cents / 100) for column, cents in money.items()}}

    def value(column: str) -> Column:
        column = column.removeprefix(f"{prefix}_")
        if column in made:
            return made[column]
        gift = (draw(8, *of_order("gift")) == 0) if column.startswith("ship_") else F.lit(False)
        receiver = F.when(gift, draw(sizes["shopper"], *of_order("receiver")) + 1).otherwise(buyer)
        if column.endswith("customer_sk"):
            return receiver
        if column.endswith("addr_sk"):
            return home(F.lit(seed), receiver, sizes)
        # Some lines ship from another warehouse than the rest of their order.
        own = of_line(column) if column == "warehouse_sk" else of_order(column.removeprefix("bill_").removeprefix("ship_") if column != "ship_mode_sk" else column)
        return draw(sizes[POINTS[next(end for end in POINTS if column.endswith(end))]], *own) + 1

    return lines.select("line", *[value(f.name).cast(f.dataType).alias(f.name) for f in _schema.schema(name).fields])


def returns(sold: DataFrame, name: str, seed: str, sizes: dict[str, int]) -> DataFrame:
    """One line in eleven comes back, 1 to 90 days after its sale, wholly or in part."""
    prefix, number, table, short = CHANNELS[name]
    order, item = F.col(number), F.col(f"{prefix}_item_sk")
    of_line = lambda what: (seed, table, what, order, item)
    back = F.col("back")
    refund = F.col(f"{prefix}_sales_price") * back
    split = draw(101, *of_line("cash")) / 100
    made = {"item_sk": item, number.removeprefix(f"{prefix}_"): order, "returned_date_sk": F.col(f"{prefix}_sold_date_sk") + 1 + draw(90, *of_line("day")), "return_quantity": back,
            "return_amt": refund, "return_amount": refund, "return_tax": refund * 0.05, "return_amt_inc_tax": refund * 1.05, "fee": draw(10_000, *of_line("fee")) / 100,
            "return_ship_cost": refund * 0.1, "refunded_cash": refund * split, "reversed_charge": refund * (1 - split) / 2, "store_credit": refund * (1 - split) / 2,
            "account_credit": refund * (1 - split) / 2, "net_loss": refund * 0.15 + draw(10_000, *of_line("fee")) / 100}

    def value(column: str) -> Column:
        column = column.removeprefix(f"{short}_")
        if column in made:
            return made[column]
        if column.endswith("time_sk"):
            return draw(46_800, *of_line("time")) + 28_800
        kept = column.removeprefix("refunded_").removeprefix("returning_")
        same = next((c for c in (f"{prefix}_{kept}", f"{prefix}_bill_{kept}") if c in sold.columns), None)
        return F.col(same) if same else draw(sizes[POINTS[kept]], *of_line(column)) + 1

    come_back = sold.filter(draw(11, *of_line("returned")) == 0).withColumn("back", draw(1 << 30, *of_line("back")) % F.col(f"{prefix}_quantity") + 1)
    return come_back.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in _schema.schema(table).fields])


def with_gaps(df: DataFrame, kept: set[str], seed: str) -> DataFrame:
    """One value in fifty missing, but for the columns ``kept``."""
    row = [F.col(c) for c in sorted(kept)]
    return df.select(*[F.col(c) if c in kept else F.when(draw(MISSING, seed, "missing", c, *row) > 0, F.col(c)).alias(c) for c in df.columns])


def make_tables(spark: SparkSession, orders: dict[str, int], items: int, stores: int, customers: int, addresses: int, seed: int = 1) -> dict[str, Callable[[], DataFrame]]:
    """Every retail table by name, made when called. ``orders`` has the tickets or orders of each sales table.

    There are at least 20 items; stock is read for one item in forty, in each warehouse and week."""
    s = str(seed)
    sizes = FIXED | {"item": max(20, items), "store": max(1, stores), "shopper": max(1, customers), "customer_address": max(1, addresses)}
    out = {name: (lambda name=name: dimension(spark, name, sizes[name], s, sizes)) for name in ("item", "store", "shopper", "customer_address")}
    out |= {"date_dim": lambda: calendar(spark)} | {name: (lambda name=name: small_dimensions(spark)[name]) for name in FIXED}
    for name, (prefix, number, table, short) in CHANNELS.items():
        lines = lambda name=name: sales(spark, name, orders[name], s, sizes)
        out[name] = lambda lines=lines, prefix=prefix, number=number: with_gaps(lines().drop("line"), {number, f"{prefix}_item_sk"}, s)
        out[table] = lambda lines=lines, name=name, short=short, number=number: with_gaps(
            returns(lines(), name, s, sizes), {f"{short}_{number.split('_', 1)[1]}", f"{short}_item_sk"}, s)

    def inventory() -> DataFrame:
        weeks, warehouses = (LAST_SALE - FIRST_SALE) // 7, FIXED["warehouse"]
        k = F.col("id")
        readings = spark.range(-(-sizes["item"] // 40) * warehouses * weeks).select(
            (julian("1998-01-01") + 7 * (k % weeks)).alias("inv_date_sk"), (F.floor(k / (weeks * warehouses)) * 40 + 1).alias("inv_item_sk"),
            (F.floor(k / weeks) % warehouses + 1).alias("inv_warehouse_sk"), draw(1001, s, "stock", k).cast("int").alias("inv_quantity_on_hand"))
        return with_gaps(readings, {"inv_date_sk", "inv_item_sk", "inv_warehouse_sk"}, s)

    return out | {"inventory": inventory}
