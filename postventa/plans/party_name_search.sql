-- Parties named 'ramirez lopez lucia' ignoring case, vowel accents and trailing blanks.
SELECT id, razon_social FROM parties
WHERE translate(lower(rtrim(razon_social)), 'áéíóúü', 'aeiouu') = 'ramirez lopez lucia'
