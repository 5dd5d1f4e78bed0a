-- uses: word_uses, word_stems
SELECT bbid, place, stem FROM word_uses JOIN word_stems USING (word) WHERE stem <> ''
