"""Realistic synthetic values for the shop's columns, and the distributions they follow."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.draws import (
    RandomDraws,
    mixture,
    uniform_choice,
    skewed_amount,
    uniform_timestamp,
    uniform_int,
    weighted_choice,
)
from tillhouse.schema import HOME_COUNTRY

# Synthetic data parameters: trading period, domestic share, prices, status weights (ordered by
# status id) and the min/max number of lines per order and units per line.
OPENED = datetime(2022, 1, 1, tzinfo=UTC)
CLOSED = datetime(2026, 6, 14, tzinfo=UTC)
DOMESTIC_SHARE = 0.7
LOWEST_PRICE, PRICE_SPAN = 0.99, 1990
STATUS_SHARES = (0.05, 0.15, 0.15, 0.60, 0.05)
LINES_PER_ORDER = (2, 4)
UNITS_PER_LINE = (1, 5)

# Domestic cities, and the default categories for a shop generated without a source dataset.
DOMESTIC_CITIES = (
    "Elva Jõgeva Keila Kärdla Otepää Paide Paldiski Põlva Rapla Tapa Tõrva Türi".split()
)
CATEGORY_NAMES = """
    Bedding Bicycles Cleaning Crafts Kitchenware Lighting Luggage Motoring Music Stationery Tools
    Watches
""".split()

# Word lists for names. Email domains use the reserved ".example" TLD, so no address is real.
_FIRST_NAMES = """
    Ada Aino Amir Anders Anu Bruno Carmen Chiara Dario Eero Elena Emil Farah Felix Greta Hanna
    Hugo Ines Ivo Jonas Kadri Kenji Lars Leila Liis Luca Maarja Marek Mateo Mira Nadia Niklas
    Olga Omar Piret Priya Rasmus Rosa Sanna Sofia Stefan Taavi Tomas Triin Ulla Viktor Yara Zofia
""".split()
_LAST_NAMES = """
    Almeida Bakker Becker Berzins Costa Dahl Dubois Eriksen Ferrari Fischer Garcia Haddad Horvat
    Ilves Jansen Kallas Kask Kim Koppel Korhonen Kovacs Kuusk Laine Lepik Lindgren Marino Meyer
    Moreau Murphy Nielsen Novak Okafor Ozols Patel Petrov Popescu Rebane Rossi Saar Sato Sepp
    Silva Tamm Torres Vaher Virtanen Walsh Zielinski
""".split()
_MAIL_HOSTS = (
    "brightpost cloudletter fastpigeon inkwell mailharbor northbox postbay".split()
)
_TOWN_PREFIXES = """
    Alder Ash Birch Bright Clear East Elm Fair Glen Green High Lake Maple Mill New North Oak Pine
    Red River Rose Silver Stone West
""".split()
_TOWN_SUFFIXES = (
    "borough bridge brook dale field ford haven mouth port stead ton wick".split()
)
_COUNTRIES = """
    Argentina Australia Austria Belgium Brazil Canada Chile Croatia Czechia Denmark Finland France
    Germany Greece Hungary Iceland India Ireland Italy Japan Kenya Latvia Lithuania Mexico
    Netherlands Norway Poland Portugal Romania Slovenia Spain Sweden Switzerland Ukraine
""".split()
_PRODUCT_STYLES = """
    Classic Compact Deluxe Durable Everyday Folding Handy Light Modern Nordic Portable Quiet
    Rugged Slim Smart Vintage
""".split()
_PRODUCT_MATERIALS = """
    Bamboo Birch Canvas Ceramic Copper Cork Felt Glass Leather Linen Oak Slate Steel Wool
""".split()
_PRODUCT_KINDS = """
    Backpack Basket Bench Blanket Bottle Bowl Clock Cushion Desk Jacket Kettle Lamp Lantern Mirror
    Mug Notebook Planter Puzzle Rug Shelf Speaker Stool Tent Tray
""".split()


def person_name(draws: RandomDraws) -> Column:
    """Generate a first and last name."""
    return F.concat_ws(" ", *_name_parts(draws))


def email_address(draws: RandomDraws, customer_id: Column) -> Column:
    """Generate a lowercase ``first.last.id@domain`` address matching ``person_name``.

    The customer id makes the address unique.
    """
    local_part = F.concat_ws(".", *_name_parts(draws), customer_id.cast("string"))
    host = uniform_choice(draws("mail host"), _MAIL_HOSTS)
    return F.lower(F.concat(local_part, F.lit("@"), host, F.lit(".example")))


def domestic_city(draws: RandomDraws) -> Column:
    return uniform_choice(draws("home city"), DOMESTIC_CITIES)


def town_name(draws: RandomDraws) -> Column:
    return F.concat(
        uniform_choice(draws("town start"), _TOWN_PREFIXES),
        uniform_choice(draws("town end"), _TOWN_SUFFIXES),
    )


def foreign_country(draws: RandomDraws) -> Column:
    return uniform_choice(draws("country"), _COUNTRIES)


def location(draws: RandomDraws) -> Column:
    """Generate a struct of ``city`` and ``country``.

    Most locations are domestic. For the rest, city and country are sampled independently.
    """
    domestic = F.struct(
        domestic_city(draws).alias("city"), F.lit(HOME_COUNTRY).alias("country")
    )
    foreign = F.struct(
        town_name(draws).alias("city"), foreign_country(draws).alias("country")
    )
    return mixture(draws("at home"), DOMESTIC_SHARE, domestic, foreign)


def product_name(draws: RandomDraws) -> Column:
    return F.concat_ws(
        " ",
        uniform_choice(draws("style"), _PRODUCT_STYLES),
        uniform_choice(draws("material"), _PRODUCT_MATERIALS),
        uniform_choice(draws("kind"), _PRODUCT_KINDS),
    )


def list_price(draws: RandomDraws) -> Column:
    return skewed_amount(
        draws("price"), draws("price factor"), LOWEST_PRICE, PRICE_SPAN
    )


def status_id(draws: RandomDraws) -> Column:
    return weighted_choice(draws("status"), STATUS_SHARES)


def line_count(draws: RandomDraws, bounds: tuple[int, int]) -> Column:
    return uniform_int(draws("lines"), *bounds)


def quantity(draws: RandomDraws) -> Column:
    return uniform_int(draws("quantity"), *UNITS_PER_LINE).cast("int")


def trading_timestamp(draws: RandomDraws) -> Column:
    """Generate a timestamp within the trading period."""
    return uniform_timestamp(draws("time"), OPENED, CLOSED)


def _name_parts(draws: RandomDraws) -> tuple[Column, Column]:
    return uniform_choice(draws("first name"), _FIRST_NAMES), uniform_choice(
        draws("last name"), _LAST_NAMES
    )
