"""Labelled sentences for the personal-data model; all names and numbers are made up.

A marked span reads ``{kind|text}``. The unmarked numbers are there so that the
model learns to leave dates, prices, versions and identifiers alone.
"""

EXAMPLES = """
Call me on {phone|(020) 555-0134} after six.
The desk answers at {phone|555-010-7788} on weekdays.
Phone {phone|(415) 555-0199} or write a letter.
tel {phone|030 5550 1234} ask for the office
Tel: {phone|(089) 5550-177} between nine and five.
Our number is {phone|+49 30 5550 1234}, day and night.
Reach them at {phone|+1 (017) 555-0113} please.
mobile {phone|0151 555 01234} private
telephone {phone|01 55 50 12 34} in Paris
His phone {phone|(212) 555-0147} was off.
Fax {phone|(212) 555-0148} still works.
You can text {phone|212-555-0149} any time.
call {phone|(303) 555-0121} now
ring {phone|303-555-0122} twice
Write to {email|ann.lee@mail.example.com} today.
Her address is {email|b.ott@example.org} and it works.
mail {email|info@example.net} for help
Contact {email|sales+eu@shop.example.com} about prices.
The server {ip|192.0.2.17} did not answer.
Blocked {ip|198.51.100.23} after three tries.
from {ip|203.0.113.9} came nothing
Paid with card {card|4111 1111 1111 1111} last week.
Card number {card|4111-1111-1111-1111} was refused.
card {card|5500005555555559} on file
Charge {card|3400 000000 00009} for the room.
charged to {card|340000000000009} again
The meeting is on 2024-05-17 at 10:30 in room 204.
It was 12.05.2021 when version 3.2.1 came out.
Between 1990 and 1995 the price rose by 12,50 percent.
Order 55012345 ships in 3 days.
Invoice 2023-000451 is due on 30/06/2023.
See pages 112-118 and table 4.
The score was 3-1 after 90 minutes.
ISBN 978-3-16-148410-0 is out of print.
He was born in 1984, the 2nd of 5 children.
Licensed under CC BY-NC 4.0.
GNU General Public License, version 3.
Apache License, Version 2.0.
The total was 1,234,567.89 dollars in 2019.
Chapter 12 begins on page 340.
token = "4f1d2a9b7c3e5f60718293a4b5c6d7e8f9012345" in the file
commit 9fceb02d0ae598e95dc970b74767f19372d61af8 broke it
Flight 4512 leaves at 06:45 from gate 22.
The code 8839201746 opens the locker.
Parcel 00340434161094042557 is on its way.
Temperatures fell from 21.5 to 9.8 degrees.
Section 12.3.4.5.6 explains the method.
He ran 100 m in 10.2 seconds on 14-08-2011.
The plot is 20 x 30 metres, 600 in all.
Room 101, floor 3, building 7.
Serial 100-200-300-400 on the back.
From 8 to 12 and 14 to 18 every day.
Sum 10 20 30 40 50 60 by hand.
In 2001 2002 2003 2004 nothing changed.
""".strip().splitlines()
