SELECT if(regexp_full_match(COLUMNS('_date$'), '\d{1,2}/\d{1,2}/\d{4}')
          AND NOT suffix(COLUMNS('_date$'), '0000'),
          try_strptime(COLUMNS('_date$'), '%m/%d/%Y')::DATE, NULL),
       special_event_name
FROM special_events_calendar
