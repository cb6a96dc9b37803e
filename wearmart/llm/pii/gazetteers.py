"""Word and prefix lists used as evidence for or against a span being PII."""

# Common top-level domains.
TOP_LEVEL_DOMAINS = """
com org net edu gov mil int info biz name io co me app dev ai eu us uk de fr es it nl be ch at se
no dk fi pl cz pt ie gr ru ua tr cn jp kr in au nz ca mx br ar cl za
""".split()

# Role-based mailboxes that do not identify an individual.
ROLE_MAILBOXES = (
    "noreply no-reply donotreply postmaster webmaster hostmaster abuse git".split()
)

# File extensions that can be mistaken for a top-level domain after an @ sign.
FILE_EXTENSIONS = "png jpg jpeg gif svg webp css js".split()

# Issuer (IIN) prefixes of the major card networks.
CARD_PREFIXES = (
    "4 51 52 53 54 55 22 23 24 25 26 27 34 37 35 36 38 6011 62 64 65".split()
)

# International calling codes.
CALLING_CODES = """
1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 52 54 55 56 57 61 62 63 64 65 81 82 86 90
91 351 353 358 380 420
""".split()

# IBAN country codes.
IBAN_COUNTRIES = (
    "AT BE BG CH CZ DE DK ES FI FR GB GR HR HU IE IT LU NL NO PL PT RO SE SK".split()
)

# Prefixes of private and reserved IP addresses, which do not identify a public host.
LOCAL_ADDRESSES = "0. 10. 127. 169.254. 192.168. 255. fe80:".split()

# Prefixes of common API keys and access tokens.
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
Alejandro Alice Amanda Ana Andrea Andreas Andrew Anna Anthony Antonio Barbara Brian Camille Carlos
Carmen Catherine Charles Christine Christopher Claire Daniel David Diego Elena Elizabeth Emily Emma
Eric Francisco François Hannah Hans Helen Isabel Isabelle Jacques James Jane Javier Jean Jennifer
Jessica John Jorge Joseph José Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Lucía Luis
Lukas Manuel Margaret Maria Marie Marta Mary María Matthew Michael Michel Michelle Miguel Monika
Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Rebecca Richard
Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Sr Sra".split()

# Street name suffixes.
STREET_TYPES = (
    "Street Avenue Road Lane Drive Boulevard Court Terrace Ave Rd Blvd".split()
)

# Words that mark a capitalised phrase as a non-person entity, such as an organisation or place.
NON_PERSON_WORDS = """
Act Airport Award Bank Center Church College Company Corporation Foundation Hall Hospital Inc
Institute Library License Museum Park Prize School Square Stadium University
""".split()

# Context words indicating that the following value is not PII.
NON_PII_CUES = """
version release build revision section commit hash checksum digest md5 sha sha1 sha256 uuid isbn ean
sku order invoice serial tracking timestamp
""".split()
