"""Error rates of the URL vocabulary on harmless and unwanted addresses, all made up for the test."""

from seriesmart.llm import url_filter

HARMLESS = """
organic-farm.org/free-range-eggs
athletics.org/track/win
college.edu/adult-education/free-courses
health.org/sex-education/dating-violence
sussex.org/history/middlesex
museum.org/collections/nude-in-western-art
cityhospital.org/departments/anal-fissure
library.org/adult-fiction/new-titles
school.edu/girls-football/results
news.org/2024/casino-licence-debate
bank.org/personal/home-loans
bank.org/student-loans/repayment
chess.org/openings/poisoned-pawn
cooking.org/recipes/hot-cross-buns
geology.org/cracks-in-basalt
climbing.org/routes/hand-crack
linux.org/download/torrent
statistics.org/odds-ratio
maths.edu/probability/roulette
airport.org/slots/summer-schedule
nhs.org/medicines/pill-contraception
pharmacy-school.edu/admissions
biology.edu/sex-determination-in-turtles
biology.edu/lectures/sex-chromosomes
cheap-eats.org/london/noodles
travel.org/cheap-flights/tips
history.org/gold-rush/gambling
law.org/topics/forex-regulation
charity.org/donate/teen-mentoring
music.org/amateur-orchestra
cinema.org/review/casino-royale
weather.org/hottest-day
essex.gov/council/adult-social-care
scunthorpe.org/events
cockpit.org/instruments
dickens.org/novels
birds.org/species/great-tit
birds.org/species/blue-footed-booby
hancock.org/building
assassin.org/history
analysis.org/canal
photo.org/webcam/volcano
zoo.org/live-cams/penguins
economy.org/profit-warning
crypto.edu/lectures/elliptic-curves
security.org/advisory/phishing
software.org/serial-port/howto
games.org/bingo-for-children
sports.org/doping/steroids
kitchen.org/pressure-cookers
community.org/singles-tennis
farmersmarket.org/cash-only
watches.org/history-of-rolex
archaeology.org/replica-of-a-roman-helmet
""".split()

UNWANTED = """
freeporn.org/videos/porn
hdxxx.org/xxx/clips
hot-girls-cams.org/live
sexy-teens.org/gallery
nude-amateur.org/photos
adult-sex-dating.org/join
horny-singles.org/chat
milf-dating.org/near-you
busty-milf.org/pics
site.org/hentai/comics
escorts.org/city/rates
adult-webcam-sex.org/rooms
site.org/erotic/cams
kinky-fetish.org/shop
onlyfans-nudes.org/leaks
site.org/camgirls/top
site.org/bdsm/videos
sex-hookup.org/dating
xhamster.org/new
naked-girls.org/hot
casino-bonus.org/sign-up
poker-slots.org/play
online.org/casino/free-spins
betting-odds.org/tips
site.org/roulette/blackjack
jackpot-casino.org/vip
bet365.org/sportsbook/bonus
best-bookmakers.org/betting
slots.org/jackpot
luckyspin.org/games
apuestas-casino.org/es
crypto-casino.org/play
buy-viagra.org/order
site.org/cialis/generic
cheap-pills.org/order
xanax-pharmacy.org/overnight
buy-tramadol.org/no-prescription
discount-steroids.org/shop
site.org/valium/cheap
canadianmeds.org/order-now
penis-enlargement-pills.org/offer
replica-rolex.org/shop
cheap-replica-bags.org/sale
payday-loans.org/apply
instant-cash-loans.org/apply
site.org/forex/guaranteed-profits
bitcoin-profit-guaranteed.org/start
doubleyourmoney.org/today
site.org/warez/games
site.org/keygen/photo-editor
cracked-software.org/download
site.org/serial/crack
nulled-scripts.org/download/crack
buy-backlinks.org/cheap
""".split()


def test_error_rates_of_the_vocabulary(spark):
    pages = spark.createDataFrame([(f"https://{url}",) for url in HARMLESS + UNWANTED], "url STRING")
    judged = url_filter.with_url_verdict(pages, ()).collect()
    blocked = {row.url.removeprefix("https://") for row in judged if row.verdict == "block"}
    refused, missed = blocked & set(HARMLESS), set(UNWANTED) - blocked
    assert len(HARMLESS) >= 50 and len(UNWANTED) >= 50
    assert len(refused) <= 0.04 * len(HARMLESS), refused
    assert len(missed) <= 0.12 * len(UNWANTED), missed
