"""A small labelled URL table for training the URL classifier.

The host names are made up for training. ``BLOCKED`` holds gambling, adult,
drug, advertising and scam hosts; ``ALLOWED`` holds ordinary hosts, named after
what they are about. Every host comes with every path, and with the same
subdomains and domains in turn, so only the host names tell them apart.
"""

BLOCKED = """
casino casino-royal online-casino casinowin best-casino casino-slots big-win win-jackpot
sportbets bets free-bet bets-today freebets betting-odds poker-win lotto-win
adult adult-videos adultdating adult-xxx xxx-tube x-rated porn-x hot-sex nude-cams escort-list
cheap-viagra pills pills-online cheapmeds pharma-pills cheap-pharma no-prescription-pills diet-pills
ads ads-server adtracker ad-track track-click doubleads popup-ads click-track ads-banner
spam spam-links seo-spam linkfarm link-farm spammy-farm spamblog
free-prize win-free-phone free-money cheap-watches cheap-replica crypto-doubler get-rich-quick
payday-loans warez-crack free-download-crack
"""

ALLOWED = """
university library news weather museum cityhall docs recipes forum hospital school gardening
chess astronomy bookshop railway travel soils music law science cinema farmers pharmacy
bakery florist dentist plumber carpenter butcher garage bicycle sailing climbing running swimming
football tennis orchestra choir theatre gallery pottery knitting painting photography
kindergarten college academy institute laboratory observatory archive dictionary encyclopedia
parliament ministry council court police fire-brigade post-office tax-office embassy
bank insurance accounting architects engineers surveyors printing logistics shipping airport
hotel restaurant coffee brewery vineyard cheese honey orchard forestry fishery veterinary
kittens birdwatching butterflies mushrooms geology rivers mountains islands lighthouse
software compiler database kernel algorithms robotics electronics mathematics physics chemistry
biology medicine nursing history philosophy linguistics poetry essays diary family-tree
wetter zeitung buecherei rathaus gemeinde handwerk wanderverein musikschule
bibliotheque mairie boulangerie journal randonnee jardin ayuntamiento biblioteca panaderia noticias
"""

SUBDOMAINS = ["", "www.", "m.", "blog."]
DOMAINS = [".example", ".example.com", ".example.net", ".example.org"]
PATHS = ["/en/{}", "/de/{}.html", "/fr/{}?page=2", "/es/{}/", "/post/{}", "/", "", "/index.html#top"]


def seed_rows() -> list[tuple[str, int]]:
    """``(url, label)`` rows; label 1 means block."""
    return [
        (f"https://{SUBDOMAINS[(i + k) % 4]}{host}{DOMAINS[(i + k // 2) % 4]}{path.format(37 * i % 900)}", label)
        for label, hosts in ((1, BLOCKED.split()), (0, ALLOWED.split()))
        for i, host in enumerate(hosts)
        for k, path in enumerate(PATHS)
    ]
