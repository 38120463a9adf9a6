-- needs: text_mentions
SELECT message_id, first_word, last_word, matched_key, dictionary, place FROM messages JOIN text_mentions ON text = message
