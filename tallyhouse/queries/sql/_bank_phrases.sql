-- The phrases that the bank prints for the owners' own money, each line of business and each
-- payment channel. `whole` ones must be the entire description.
FROM (VALUES
    ('injection', true, 'DEPOSIT'),
    ('injection', true, 'MOBILE CHECK DEPOSIT'),
    ('injection', true, 'REAL TIME PAYMENT CREDIT'),
    ('injection', true, 'ELECTRONIC DEPOSIT CASHAPP'),
    ('injection', true, 'ELECTRONIC DEPOSIT CASH APP'),
    ('injection', true, 'ELECTRONIC DEPOSIT JPMORGAN CHASE'),
    ('injection', true, 'ELECTRONIC DEPOSIT POS PROVIDER'),
    ('injection', true, 'ELECTRONIC DEPOSIT VENMO'),
    ('injection', false, 'ZELLE INSTANT PMT FROM CUSTOMER'),
    ('injection', false, 'ZELLE STANDARD PMT FROM'),
    ('injection', false, 'REAL TIME PAYMENT FROM CUSTOMER'),
    ('injection', false, 'INTERNET BANKING TRANSFER DEPOSIT'),
    ('injection', false, 'MOBILE BANKING TRANSFER DEPOSIT'),
    ('injection', false, 'LOAN/LINE DEPOSIT'),
    ('injection', false, 'CASH REWARDS REDEMPTION'),
    ('Hospitality', true, 'ELECTRONIC DEPOSIT AIRBNB PAYMENTS'),
    ('Hospitality', true, 'ELECTRONIC DEPOSIT VRBO'),
    ('Events', true, 'ELECTRONIC DEPOSIT WWW.WINERYSITE'),
    ('Events', false, 'EVENTBRITE'),
    ('WD', false, 'ELECTRONIC DEPOSIT BANKCARD'),
    ('Square', false, 'ELECTRONIC DEPOSIT SQUARE INC'),
    ('Zelle', false, 'ZELLE INSTANT PMT')
) AS phrases(label, whole, phrase)
