"""Column expressions for the IPv4 addresses and proxy chains in the fifth field of a valid log line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_ADDRESS = "-"


def remove_spaces(text: Column) -> Column:
    return F.replace(text, F.lit(" "), F.lit(""))


def address_chain(addresses: Column) -> Column:
    """Split the proxy chain into an array ordered from client to nearest proxy; null if there is no address."""
    return F.when(addresses != NO_ADDRESS, F.split(remove_spaces(addresses), ","))


def first_address(addresses: Column) -> Column:
    """Return the self-reported client address, or null if there is no address."""
    return F.when(
        addresses != NO_ADDRESS, remove_spaces(F.substring_index(addresses, ",", 1))
    )


def last_address(addresses: Column) -> Column:
    """Return the nearest hop, which is used for geolocation, or null if there is no address."""
    return F.when(
        addresses != NO_ADDRESS, remove_spaces(F.substring_index(addresses, ",", -1))
    )


def ipv4_to_number(address: Column) -> Column:
    """Convert an IPv4 address to an integer, parsing octets as decimal; null if any octet exceeds 255."""
    octets = F.split(address, r"\.")
    a, b, c, d = (F.get(octets, index).try_cast("long") for index in range(4))
    return F.when(F.greatest(a, b, c, d) <= 255, ((a * 256 + b) * 256 + c) * 256 + d)


def network_prefix(address_number: Column) -> Column:
    """Return the first two octets (the /16 prefix) of a numeric IPv4 address, such as ``172.16``."""
    return F.concat_ws(
        ".", F.shiftright(address_number, 24), F.shiftright(address_number, 16) % 256
    )
